SELECT glosa_norm, year::INT AS year,
       if(bool_and(year(fecha) = year), 'appeared', 'vanished') AS change,
       count(*) AS records, codigo_tallo_cie11
FROM (SELECT *, unnest([year(fecha), year(fecha) + 1]) AS year FROM curated WHERE glosa_norm <> '')
WHERE year BETWEEN 2020 AND 2025
GROUP BY glosa_norm, year, codigo_tallo_cie11 HAVING count(DISTINCT year(fecha)) = 1

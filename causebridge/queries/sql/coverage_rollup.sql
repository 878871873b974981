SELECT CASE grouping(year, zona, establecimiento)
           WHEN 0 THEN 'facility' WHEN 1 THEN 'zone' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, zona, establecimiento, count(*) AS records,
       count(*) FILTER (precision_semantica = 'Exacta') AS n_exacta,
       count(*) FILTER (precision_semantica = 'Agregada') AS n_agregada,
       count(*) FILTER (precision_semantica = 'Proxy') AS n_proxy,
       count(*) FILTER (precision_semantica IS NULL) AS unmapped,
       count(precision_semantica) / count(*) AS coverage
FROM (SELECT *, year(fecha)::INT AS year FROM curated)
GROUP BY ROLLUP (year, zona, establecimiento) HAVING count(*) > 0

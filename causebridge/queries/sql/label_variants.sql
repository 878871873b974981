SELECT glosa_causa, glosa_norm, codigo_tallo_cie11, count(*) AS records,
       count(DISTINCT establecimiento) AS facilities,
       min(fecha) AS first_date, max(fecha) AS last_date,
       count(*) / sum(count(*)) OVER (PARTITION BY glosa_norm) AS share_of_key
FROM curated WHERE codigo_tallo_cie11 IS NOT NULL GROUP BY 1, 2, 3

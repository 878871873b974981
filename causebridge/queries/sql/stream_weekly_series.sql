SELECT date_trunc('week', fecha)::DATE AS week_start, codigo_tallo_cie11, count(*) AS records,
       coalesce(sum(total), 0)::BIGINT AS visits
FROM (SELECT DISTINCT * EXCLUDE (recibido_en) FROM clinical)
WHERE year(fecha) BETWEEN 2019 AND 2025 GROUP BY ALL

WITH usable AS (
    SELECT codigo_tallo_cie11, riesgo_quiebre_serie, date_trunc('month', fecha)::DATE AS month,
           sum(total) AS visits
    FROM clinical WHERE year(fecha) BETWEEN 2019 AND 2025 AND total > 0 GROUP BY ALL
), shares AS (
    SELECT *, coalesce(visits, 0) / sum(visits) OVER (PARTITION BY month) AS share
    FROM (
        SELECT DISTINCT codigo_tallo_cie11, riesgo_quiebre_serie,
               unnest((SELECT list(DISTINCT month) FROM usable)) AS month
        FROM usable
    ) LEFT JOIN usable USING (codigo_tallo_cie11, riesgo_quiebre_serie, month)
), splits AS (
    SELECT *, avg(share) OVER earlier AS mean_before, avg(share) OVER later AS mean_after,
           var_pop(share) OVER earlier * count(*) OVER earlier
               + var_pop(share) OVER later * count(*) OVER later AS deviation
    FROM shares
    WINDOW series AS (PARTITION BY codigo_tallo_cie11 ORDER BY month),
           earlier AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER earlier >= 6 AND count(*) OVER later >= 6
), best AS (
    SELECT * FROM splits
    QUALIFY deviation <= min(deviation) OVER (PARTITION BY codigo_tallo_cie11) * (1 + 1e-12)
)
SELECT codigo_tallo_cie11, month AS break_month, mean_before, mean_after, riesgo_quiebre_serie
FROM best QUALIFY month = min(month) OVER (PARTITION BY codigo_tallo_cie11)

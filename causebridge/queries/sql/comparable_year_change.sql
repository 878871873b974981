WITH days AS (
    SELECT establecimiento, year(fecha) AS year, count(DISTINCT fecha) AS n FROM emergency_records
    WHERE year(fecha) BETWEEN 2019 AND 2025 GROUP BY ALL
), panel AS (
    SELECT a.*, b.n AS n_before
    FROM days a JOIN days b ON a.establecimiento = b.establecimiento AND a.year = b.year + 1
), exposure AS (
    SELECT year, count(*) AS facilities, sum(n)::BIGINT AS report_days,
           sum(n_before)::BIGINT AS report_days_before
    FROM panel GROUP BY year
), care AS (
    SELECT year, grupo_gestion_red,
           coalesce(sum(total) FILTER (year(fecha) = year), 0)::BIGINT AS visits,
           coalesce(sum(total) FILTER (year(fecha) < year), 0)::BIGINT AS visits_before
    FROM panel JOIN clinical USING (establecimiento)
    WHERE year(fecha) IN (year, year - 1) AND riesgo_quiebre_serie = 'Bajo' GROUP BY ALL
)
SELECT year::INT AS year, grupo_gestion_red, facilities, report_days, report_days_before,
       visits, visits_before,
       (visits / report_days) / (nullif(visits_before, 0) / report_days_before) AS rate_ratio
FROM care JOIN exposure USING (year)

WITH covered AS (
    SELECT DISTINCT establecimiento, fecha FROM clinical
    WHERE establecimiento IS NOT NULL AND year(fecha) BETWEEN 2019 AND 2025
), gaps AS (
    SELECT establecimiento, fecha + 1 AS gap_start,
           lead(fecha) OVER (PARTITION BY establecimiento ORDER BY fecha) - 1 AS gap_end
    FROM covered QUALIFY gap_end >= gap_start
)
SELECT gaps.*, (gap_end - gap_start + 1)::INT AS n_days, count(fecha) AS unmapped_records
FROM gaps LEFT JOIN (FROM curated WHERE codigo_tallo_cie11 IS NULL) c
    ON c.establecimiento = gaps.establecimiento AND fecha BETWEEN gap_start AND gap_end
GROUP BY ALL

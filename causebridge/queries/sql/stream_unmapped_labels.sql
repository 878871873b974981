WITH adopters AS (
    SELECT glosa_norm, min(recibido_en) AS raised_at FROM unmapped
    WHERE establecimiento IS NOT NULL GROUP BY glosa_norm, establecimiento
    QUALIFY row_number() OVER (PARTITION BY glosa_norm ORDER BY raised_at) = 3
)
SELECT glosa_norm, count(*) AS records, count(DISTINCT establecimiento) AS facilities,
       min(recibido_en) AS first_seen, max(recibido_en) AS last_seen, raised_at
FROM unmapped LEFT JOIN adopters USING (glosa_norm) GROUP BY ALL

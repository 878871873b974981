WITH days AS (
    SELECT establecimiento, codigo_tallo_cie11, fecha, glosa_norm FROM clinical
    WHERE establecimiento IS NOT NULL AND fecha IS NOT NULL AND codigo_tallo_cie11 IN (
        SELECT codigo_tallo_cie11 FROM resolver WHERE NOT es_total GROUP BY 1 HAVING count(*) > 1
    )
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY establecimiento, codigo_tallo_cie11, fecha ORDER BY count(*) DESC, glosa_norm
    ) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY establecimiento, codigo_tallo_cie11 ORDER BY fecha)
              - row_number() OVER (PARTITION BY establecimiento, glosa_norm ORDER BY fecha) AS run
    FROM days
)
SELECT establecimiento, codigo_tallo_cie11, min(fecha) AS first_date, max(fecha) AS last_date,
       glosa_norm, count(*) AS days_reported
FROM runs GROUP BY establecimiento, codigo_tallo_cie11, glosa_norm, run

WITH causes AS (
    SELECT establecimiento, year(fecha)::INT AS year, codigo_tallo_cie11,
           min(descripcion_cie11) AS descripcion_cie11, coalesce(sum(total), 0)::BIGINT AS visits
    FROM clinical WHERE NOT es_residual GROUP BY ALL
), everything AS (
    SELECT establecimiento, year(fecha)::INT AS year, sum(total) AS all_visits
    FROM clinical GROUP BY ALL
)
SELECT establecimiento, year,
       (row_number() OVER (
           PARTITION BY establecimiento, year ORDER BY visits DESC, codigo_tallo_cie11
       ))::INT AS place,
       codigo_tallo_cie11, descripcion_cie11, visits, visits / nullif(all_visits, 0) AS share
FROM causes JOIN everything USING (establecimiento, year) QUALIFY place <= 5

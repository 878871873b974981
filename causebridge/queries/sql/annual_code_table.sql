WITH dated AS (SELECT *, year(fecha)::INT AS year FROM clinical WHERE fecha IS NOT NULL),
levels AS (
    SELECT year, 'code' AS level, nombre_capitulo, codigo_tallo_cie11, descripcion_cie11,
           total, precision_semantica
    FROM dated
    UNION ALL
    SELECT year, 'chapter', nombre_capitulo, NULL, NULL, total, precision_semantica FROM dated
    UNION ALL
    SELECT year, 'year', NULL, NULL, NULL, total, precision_semantica FROM dated
)
SELECT year, level, nombre_capitulo, codigo_tallo_cie11,
       min(descripcion_cie11) AS descripcion_cie11,
       coalesce(sum(total), 0)::BIGINT AS visits,
       coalesce(sum(total) FILTER (precision_semantica = 'Proxy'), 0)::BIGINT AS proxy_visits,
       visits / nullif(sum(visits) OVER (PARTITION BY year, level), 0) AS share_of_year
FROM levels GROUP BY 1, 2, 3, 4

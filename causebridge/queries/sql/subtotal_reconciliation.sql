WITH lines AS (SELECT DISTINCT * EXCLUDE (recibido_en) FROM curated WHERE formulario_id IS NOT NULL)
SELECT *, reported - detail AS difference,
       (SELECT count(*) FROM lines
        WHERE lines.formulario_id = g.formulario_id AND codigo_tallo_cie11 IS NULL)
           AS unmapped_lines
FROM (
    SELECT formulario_id, grupo_gestion_red, max(total) FILTER (es_total) AS reported,
           coalesce(sum(total) FILTER (NOT es_total), 0)::BIGINT AS detail
    FROM lines WHERE codigo_tallo_cie11 <> 'OP00' GROUP BY ALL
) g WHERE reported <> detail

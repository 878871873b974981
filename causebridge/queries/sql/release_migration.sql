WITH moves AS (
    SELECT codigo_tallo, capitulo, coalesce(
        (SELECT min(d.codigo_tallo) FROM draft_master d WHERE d.codigo_tallo = m.codigo_tallo),
        (SELECT min(d.codigo_tallo) FROM draft_master d WHERE d.uri_foundation = m.uri_foundation)
    ) AS new_code
    FROM master m WHERE codigo_tallo IN (SELECT codigo_tallo_cie11 FROM resolver)
), migrated AS (
    SELECT glosa_norm, coalesce(new_code, r.codigo_tallo_cie11) AS codigo_tallo_cie11,
           coalesce(n.descripcion, grupo_epidemiologico) AS descripcion_cie11,
           coalesce(n.nombre_capitulo, '-') AS nombre_capitulo,
           if(new_code IS NOT NULL AND o.capitulo IS DISTINCT FROM n.capitulo,
              'Alto', r.riesgo_quiebre_serie) AS riesgo_quiebre_serie,
           r.codigo_tallo_cie11 AS previous_code,
           CASE WHEN o.codigo_tallo IS NULL THEN 'outside' WHEN new_code IS NULL THEN 'removed'
                WHEN new_code = o.codigo_tallo THEN 'kept' ELSE 'recoded' END AS status
    FROM resolver r LEFT JOIN moves o ON o.codigo_tallo = r.codigo_tallo_cie11
    LEFT JOIN draft_master n ON n.codigo_tallo = coalesce(new_code, r.codigo_tallo_cie11)
)
SELECT registro_id, glosa_causa, migrated.* EXCLUDE (glosa_norm)
FROM curated LEFT JOIN migrated ON curated.glosa_norm = migrated.glosa_norm

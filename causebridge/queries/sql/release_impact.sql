WITH moves AS (
    SELECT *, coalesce(
        (SELECT min(d.codigo_tallo) FROM draft_master d WHERE d.codigo_tallo = m.codigo_tallo),
        (SELECT min(d.codigo_tallo) FROM draft_master d WHERE d.uri_foundation = m.uri_foundation)
    ) AS new_code
    FROM master m WHERE codigo_tallo IN (SELECT codigo_tallo_cie11 FROM resolver)
)
SELECT o.codigo_tallo AS codigo_tallo_cie11,
       CASE WHEN new_code IS NULL THEN 'removed' WHEN new_code = o.codigo_tallo THEN 'kept'
            ELSE 'recoded' END AS status,
       new_code, o.capitulo AS old_capitulo, n.capitulo AS new_capitulo,
       if(new_code IS NULL, NULL, o.descripcion IS DISTINCT FROM n.descripcion) AS retitled,
       if(new_code IS NULL, NULL, o.capitulo IS DISTINCT FROM n.capitulo) AS series_break,
       (SELECT count(*) FROM curated c WHERE c.codigo_tallo_cie11 = o.codigo_tallo) AS records
FROM moves o LEFT JOIN draft_master n ON n.codigo_tallo = new_code

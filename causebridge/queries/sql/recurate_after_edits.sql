WITH old AS (SELECT * EXCLUDE (orden) FROM resolver),
new AS (SELECT * EXCLUDE (orden, edicion_id) FROM edited_resolver),
changed AS ((FROM old EXCEPT FROM new) UNION (FROM new EXCEPT FROM old))
SELECT c.codigo_tallo_cie11 AS old_code, new.codigo_tallo_cie11 AS new_code, count(*) AS records,
       coalesce(sum(total), 0)::BIGINT AS visits
FROM curated c LEFT JOIN new USING (glosa_norm)
WHERE glosa_norm IN (SELECT glosa_norm FROM changed)
GROUP BY ALL

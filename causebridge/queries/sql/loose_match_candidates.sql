WITH loose AS (
    SELECT DISTINCT glosa_norm,
           trim(regexp_replace(strip_accents(glosa_norm), '[^A-Z0-9]+', ' ', 'g')) AS form
    FROM label_key
)
SELECT u.glosa_norm, r.glosa_norm AS candidate, r.codigo_tallo_cie11, count(*) AS records,
       count(DISTINCT r.codigo_tallo_cie11) OVER (PARTITION BY u.glosa_norm) > 1 AS ambiguous
FROM (FROM unmapped JOIN loose USING (glosa_norm)) u
JOIN (FROM resolver JOIN loose USING (glosa_norm)) r USING (form)
WHERE form <> '' GROUP BY 1, 2, 3

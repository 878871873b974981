WITH verdicts AS (
    SELECT glosa_norm, codigo_asignado, count(DISTINCT revision_id) AS votes
    FROM label_reviews JOIN label_key ON raw = glosa_causa
    WHERE glosa_norm <> '' AND codigo_asignado IS NOT NULL GROUP BY 1, 2
    QUALIFY votes > sum(votes) OVER (PARTITION BY glosa_norm) / 2
)
SELECT registro_id, glosa_causa,
       coalesce(c.codigo_tallo_cie11, codigo_asignado) AS codigo_tallo_cie11,
       CASE WHEN c.codigo_tallo_cie11 IS NOT NULL THEN 'dictionary'
            WHEN codigo_asignado IS NOT NULL THEN 'review' ELSE 'none' END AS source,
       CASE WHEN source = 'review' THEN verdicts.votes END AS votes
FROM curated c LEFT JOIN verdicts USING (glosa_norm)

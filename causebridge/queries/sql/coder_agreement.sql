WITH reviews AS (
    SELECT DISTINCT label_reviews.*, glosa_norm
    FROM label_reviews LEFT JOIN label_key ON raw = glosa_causa
), verdicts AS (
    SELECT own.revision_id, other.codigo_asignado AS verdict,
           count(DISTINCT other.revisor_id) AS votes
    FROM reviews own JOIN reviews other USING (glosa_norm)
    WHERE glosa_norm <> '' AND other.codigo_asignado IS NOT NULL
      AND other.revisor_id IS DISTINCT FROM own.revisor_id
    GROUP BY 1, 2
    QUALIFY votes >= 2 AND votes > sum(votes) OVER (PARTITION BY own.revision_id) / 2
)
SELECT revisor_id, count(*) AS reviews, count(*) - count(codigo_asignado) AS gave_up,
       count(codigo_asignado = verdict) AS compared,
       avg((codigo_asignado = verdict)::INT) AS agreement
FROM reviews LEFT JOIN verdicts USING (revision_id) GROUP BY revisor_id

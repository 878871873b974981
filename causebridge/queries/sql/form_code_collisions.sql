WITH lines AS (
    SELECT DISTINCT * EXCLUDE (recibido_en) FROM clinical WHERE formulario_id IS NOT NULL
)
SELECT formulario_id, codigo_tallo_cie11, count(DISTINCT glosa_norm) AS n_keys, count(*) AS n_lines,
       coalesce(sum(total), 0)::BIGINT AS visits, (visits - max(key_visits))::BIGINT AS excess
FROM (
    SELECT *, sum(coalesce(total, 0)) OVER (PARTITION BY formulario_id, glosa_norm) AS key_visits
    FROM lines
) GROUP BY 1, 2 HAVING n_keys > 1

WITH current_records AS (
    SELECT registro_id, formulario_id, establecimiento, tipo_establecimiento, zona, fecha,
           glosa_causa, total, edad_0, edad_1_4, edad_5_14, edad_15_64, edad_65_mas, recibido_en
    FROM corrected
), sides AS (
    SELECT true AS is_stored, * EXCLUDE (glosa_norm) FROM curated
    UNION ALL BY NAME
    SELECT false AS is_stored, * EXCLUDE (raw, glosa_norm, orden, edicion_id) FROM current_records
    LEFT JOIN label_key ON raw = glosa_causa LEFT JOIN edited_resolver USING (glosa_norm)
), spelt AS (
    SELECT COLUMNS(*)::VARCHAR FROM sides
), listed AS (
    SELECT registro_id, is_stored::BOOLEAN AS is_stored,
           list_value(*COLUMNS(* EXCLUDE (is_stored))) AS cells
    FROM spelt
), differing AS (
    SELECT registro_id, count(*) FILTER (is_stored) AS stored_rows,
           count(*) FILTER (NOT is_stored) AS expected_rows,
           list_sort(list(cells[:14]) FILTER (is_stored))
               IS DISTINCT FROM list_sort(list(cells[:14]) FILTER (NOT is_stored)) AS altered
    FROM listed GROUP BY 1
    HAVING list_sort(list(cells) FILTER (is_stored))
        IS DISTINCT FROM list_sort(list(cells) FILTER (NOT is_stored))
), one_sided AS (
    SELECT DISTINCT registro_id, place
    FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM listed)
    GROUP BY registro_id, place, cell HAVING count(DISTINCT is_stored) = 1
), header AS (
    SELECT list_value(*COLUMNS(*)) AS names
    FROM (SELECT alias(COLUMNS(* EXCLUDE (is_stored))) FROM sides LIMIT 1)
), changed AS (
    SELECT registro_id, string_agg(names[place], ',' ORDER BY place) AS columns
    FROM one_sided, header GROUP BY 1
)
SELECT registro_id::BIGINT AS registro_id,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN expected_rows = 0 THEN 'surplus'
            WHEN altered THEN 'record_differs' ELSE 'coding_differs' END AS finding,
       stored_rows, expected_rows,
       if(stored_rows * expected_rows > 0, coalesce(changed.columns, ''), NULL) AS changed_columns
FROM differing LEFT JOIN changed USING (registro_id)

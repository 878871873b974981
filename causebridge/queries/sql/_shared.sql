-- The relations that the statements share. [\t-\r\x{85}\p{Z}] is Unicode white space.
WITH every_label AS (
    SELECT glosa_causa AS raw FROM emergency_records
    UNION SELECT glosa_causa FROM record_corrections
    UNION SELECT glosa_causa FROM label_reviews
    UNION SELECT glosa_original FROM label_dictionary
    UNION SELECT glosa_original FROM dictionary_edits
), normalized AS (
    SELECT raw,
           replace(raw, chr(160), ' ') AS text_1,
           regexp_replace(text_1, '^[ .\-]+', '') AS text_2,
           regexp_replace(text_2, '[\t-\r\x{85}\p{Z}]*\([^\n]*?\)[\t-\r\x{85}\p{Z}]*', ' ', 'g')
               AS text_3,
           regexp_replace(text_3, '[\t-\r\x{85}\p{Z}]*[A-Z][0-9][0-9][^\n]*\z', '') AS text_4,
           regexp_replace(upper(text_4), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g')
               AS glosa_norm
    FROM every_label
), label_key AS (
    SELECT raw, glosa_norm FROM normalized
), masters AS (
    WITH sheets AS (
        SELECT 'current' AS edition, * FROM classification_sheet
        UNION ALL BY NAME
        SELECT 'draft' AS edition, * FROM classification_draft
    ), chapters AS (
        SELECT edition, chapter_no, title AS nombre_capitulo FROM sheets
        WHERE class_kind = 'chapter'
        QUALIFY row_number() OVER (PARTITION BY edition, chapter_no ORDER BY row_no) = 1
    )
    SELECT code AS codigo_tallo,
           regexp_replace(title, '^[\-\t-\r\x{85}\p{Z}]+', '') AS descripcion,
           chapter_no AS capitulo, nombre_capitulo,
           TRY_CAST(depth_in_kind AS SMALLINT) AS profundidad,
           is_leaf ILIKE '%true%' AS es_hoja, is_residual ILIKE '%true%' AS es_residual,
           release_uri AS uri_mms, foundation_uri AS uri_foundation, edition,
           row_number() OVER (PARTITION BY edition, code ORDER BY row_no) AS occurrence
    FROM sheets LEFT JOIN chapters USING (edition, chapter_no)
    WHERE regexp_matches(code, '[^\t-\r\x{85}\p{Z}]')
), master AS (
    SELECT * FROM masters WHERE edition = 'current' AND occurrence = 1
), draft_master AS (
    SELECT * FROM masters WHERE edition = 'draft' AND occurrence = 1
), last_edits AS (
    SELECT * FROM dictionary_edits WHERE accion IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY orden ORDER BY editado_en DESC, edicion_id DESC) = 1
), resolvers AS (
    SELECT glosa_norm, glosa_original, codigo_tallo_cie11, grupo_epidemiologico, grupo_gestion_red,
           es_total, e.es_residual,
           CASE WHEN es_total THEN 'Agregada' WHEN e.es_residual THEN 'Proxy' ELSE 'Exacta' END
               AS precision_semantica,
           if(codigo_tallo_cie11 IN ('1E32', '8B20'), 'Alto', 'Bajo') AS riesgo_quiebre_serie,
           coalesce(m.nombre_capitulo, '-') AS nombre_capitulo,
           coalesce(m.descripcion, grupo_epidemiologico) AS descripcion_cie11,
           orden, edicion_id, edited
    FROM (
        SELECT false AS edited, * FROM label_dictionary
        UNION ALL BY NAME
        SELECT true AS edited, * FROM label_dictionary ANTI JOIN last_edits USING (orden)
        UNION ALL BY NAME
        SELECT true AS edited, * FROM last_edits WHERE accion = 'upsert'
    ) e
    JOIN label_key ON raw = glosa_original AND glosa_norm <> ''
    LEFT JOIN master m ON codigo_tallo = codigo_tallo_cie11
    QUALIFY row_number() OVER (PARTITION BY edited, glosa_norm ORDER BY orden) = 1
), resolver AS (
    SELECT * EXCLUDE (edicion_id, edited) FROM resolvers WHERE NOT edited
), edited_resolver AS (
    SELECT * EXCLUDE (edited) FROM resolvers WHERE edited
), curated AS (
    SELECT * EXCLUDE (raw, orden) FROM emergency_records
    LEFT JOIN label_key ON raw = glosa_causa
    LEFT JOIN resolver USING (glosa_norm)
), clinical AS (
    SELECT * FROM curated WHERE codigo_tallo_cie11 <> 'OP00' AND NOT es_total
), unmapped AS (
    SELECT * FROM curated WHERE codigo_tallo_cie11 IS NULL AND glosa_norm <> ''
), group_weeks AS (
    WITH usable AS (
        SELECT *, date_trunc('week', fecha)::DATE AS week_start FROM clinical
        WHERE year(fecha) BETWEEN 2019 AND 2025
    ), calendar AS (
        SELECT grupo_epidemiologico, DATE '2018-12-31' + 7 * unnest(range(366))::INT AS week_start
        FROM (SELECT DISTINCT grupo_epidemiologico FROM usable)
    )
    SELECT grupo_epidemiologico, week_start, coalesce(sum(total), 0)::BIGINT AS visits,
           count(DISTINCT establecimiento) AS facilities
    FROM calendar LEFT JOIN usable USING (grupo_epidemiologico, week_start) GROUP BY ALL
), last_corrections AS (
    SELECT * FROM record_corrections WHERE accion IN ('upsert', 'delete')
    QUALIFY row_number()
        OVER (PARTITION BY registro_id ORDER BY corregido_en DESC, correccion_id DESC) = 1
), corrected AS (
    SELECT * EXCLUDE (glosa_norm) FROM curated ANTI JOIN last_corrections USING (registro_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (corregido_en, accion, raw, glosa_norm, orden) FROM last_corrections
    LEFT JOIN label_key ON raw = glosa_causa
    LEFT JOIN resolver USING (glosa_norm)
    WHERE accion = 'upsert'
), old_chapters AS (
    SELECT grupo_gestion_red, arg_min(codigo_tallo_cie11, orden) AS old_chapter FROM resolver
    WHERE es_total AND codigo_tallo_cie11 <> 'OP00' GROUP BY ALL
), tree AS (
    SELECT *, if(class_kind = 'chapter', 0, len(regexp_extract_all(
               regexp_extract(title, '^[\-\t-\r\x{85}\p{Z}]*'), '-'))) AS indent
    FROM classification_sheet WHERE title IS NOT NULL
), lineage AS (
    WITH RECURSIVE parents AS MATERIALIZED (
        SELECT child.row_no, max(above.row_no) AS parent
        FROM (SELECT row_no, unnest(range(indent)) AS indent FROM tree) child
        ASOF JOIN tree above ON above.indent = child.indent AND above.row_no < child.row_no
        GROUP BY ALL
    ), climb AS (
        SELECT row_no, row_no AS ancestor_row_no, 0 AS distance FROM tree
        UNION ALL
        SELECT climb.row_no, parent, distance + 1
        FROM climb JOIN parents ON parents.row_no = ancestor_row_no
    )
    SELECT * FROM climb
)

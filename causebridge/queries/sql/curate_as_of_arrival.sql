-- The whole dictionary is merged afresh for every moment at which it was edited.
WITH history AS (
    SELECT *, '-infinity'::TIMESTAMPTZ AS editado_en, 'upsert' AS accion FROM label_dictionary
    UNION ALL BY NAME
    SELECT * FROM dictionary_edits WHERE accion IN ('upsert', 'delete')
), moments AS (
    SELECT editado_en AS moment FROM history UNION SELECT '-infinity'::TIMESTAMPTZ
), dictionaries AS (
    SELECT * FROM moments JOIN history ON editado_en <= moment
    QUALIFY row_number()
        OVER (PARTITION BY moment, orden ORDER BY editado_en DESC, edicion_id DESC) = 1
), past AS (
    SELECT moment, glosa_norm, codigo_tallo_cie11 AS code_then,
           CASE WHEN es_total THEN 'Agregada' WHEN es_residual THEN 'Proxy' ELSE 'Exacta' END
               AS precision_then
    FROM dictionaries JOIN label_key ON raw = glosa_original
    WHERE accion = 'upsert' AND glosa_norm <> ''
    QUALIFY row_number() OVER (PARTITION BY moment, glosa_norm ORDER BY orden) = 1
)
SELECT registro_id, recibido_en, glosa_causa, code_then, precision_then,
       today.codigo_tallo_cie11 AS code_now
FROM curated ASOF JOIN moments ON moment <= recibido_en
LEFT JOIN past USING (moment, glosa_norm)
LEFT JOIN edited_resolver today USING (glosa_norm)

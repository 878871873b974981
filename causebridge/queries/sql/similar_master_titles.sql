WITH titles AS (
    SELECT codigo_tallo, descripcion,
           regexp_replace(replace(descripcion, chr(160), ' '), '^[ .\-]+', '') AS t2,
           regexp_replace(t2, '[\t-\r\x{85}\p{Z}]*\([^\n]*?\)[\t-\r\x{85}\p{Z}]*', ' ', 'g') AS t3,
           regexp_replace(t3, '[A-Z][0-9][0-9][^\n]*\z', '') AS t4,
           regexp_replace(upper(t4), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g') AS text
    FROM master
), texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM (
        SELECT codigo_tallo, descripcion, text FROM titles
        UNION SELECT NULL, NULL, glosa_norm FROM unmapped
    )
), grams AS MATERIALIZED (
    SELECT id, codigo_tallo IS NULL AS is_key, len(trigrams) AS size, unnest(trigrams) AS gram
    FROM (
        SELECT *, list_distinct([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS trigrams
        FROM texts
    )
), pairs AS (
    SELECT k.id AS key_id, t.id AS title_id, count(*) / (k.size + t.size - count(*)) AS similarity
    FROM grams k JOIN grams t USING (gram) WHERE k.is_key AND NOT t.is_key
    GROUP BY k.id, t.id, k.size, t.size HAVING 17 * count(*) >= 7 * (k.size + t.size)
)
SELECT k.text AS glosa_norm, t.codigo_tallo, t.descripcion, similarity
FROM pairs JOIN texts k ON k.id = key_id JOIN texts t ON t.id = title_id

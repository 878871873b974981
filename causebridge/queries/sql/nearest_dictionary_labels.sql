-- DuckDB counts edits in bytes, so both keys are first spelt with one byte per character.
WITH pairs AS (
    SELECT u.glosa_norm, r.glosa_norm AS candidate, codigo_tallo_cie11, records,
           list_sort(list_distinct(split(candidate, ''))) AS alphabet,
           [array_to_string([chr(coalesce(list_position(alphabet, c), 0) + 1)
                             FOR c IN split(text, '')], '')
            FOR text IN [u.glosa_norm, candidate]] AS spelt,
           levenshtein(spelt[1], spelt[2])::INT AS distance
    FROM (SELECT glosa_norm, count(*) AS records FROM unmapped GROUP BY ALL) u
    JOIN resolver r ON abs(length(u.glosa_norm) - length(r.glosa_norm)) <= 3
)
SELECT glosa_norm,
       (row_number() OVER (PARTITION BY glosa_norm ORDER BY distance, candidate))::INT AS choice,
       candidate, distance, codigo_tallo_cie11, records
FROM pairs WHERE distance <= 3 QUALIFY choice <= 3

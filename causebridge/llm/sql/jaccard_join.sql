WITH RECURSIVE tokens AS (
    SELECT line, len(words) AS n_words, unnest(lower_words) AS word,
        generate_subscripts(lower_words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT line, concat_ws(
        ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text,
        lead(word, 4) OVER text
    ) AS shingle
    FROM tokens
    WINDOW text AS (PARTITION BY line ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT line, count(*) AS size FROM shingles GROUP BY line
), shared AS (
    SELECT x.line AS a, y.line AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.line = a JOIN sizes y ON y.line = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)
), degrees AS (
    SELECT a AS line, count(*) AS n_links FROM links WHERE a <> b GROUP BY a
), reached(line, doc_id) AS (
    SELECT line, doc_id FROM worded
    UNION SELECT b, doc_id FROM reached JOIN links ON a = line
)
SELECT any_value(w.doc_id) AS doc_id, coalesce(any_value(size), 0) AS n_shingles,
    min(r.doc_id) AS component_id, coalesce(any_value(n_links), 0) AS n_links
FROM worded w JOIN reached r USING (line) LEFT JOIN sizes USING (line)
    LEFT JOIN degrees USING (line)
GROUP BY line

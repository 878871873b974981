WITH tokens AS (
    SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT line, place,
        word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM tokens WINDOW text AS (PARTITION BY line ORDER BY place)
), repeats AS (
    SELECT line, count(DISTINCT place + step) AS n_repeat_words
    FROM range(3) steps(step),
        (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY line, three) > 1)
    GROUP BY line
), lined AS (
    SELECT *,
        [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM lined LEFT JOIN repeats USING (line)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM measured

WITH coded AS (
    SELECT * FROM classification_draft WHERE regexp_matches(code, '[^\t-\r\x{85}\p{Z}]')
), chapters AS (
    SELECT * FROM classification_draft WHERE class_kind = 'chapter' AND chapter_no IS NOT NULL
)
SELECT row_no, defect, code, chapter_no FROM (
    SELECT *, 'repeated_code' AS defect FROM coded
    QUALIFY row_no > min(row_no) OVER (PARTITION BY code)
    UNION ALL
    SELECT *, 'padded_code' FROM coded
    WHERE regexp_matches(code, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]\z')
    UNION ALL
    SELECT *, 'bad_depth' FROM coded WHERE depth_in_kind NOT BETWEEN 0 AND 255
    UNION ALL
    SELECT *, 'no_title' FROM coded WHERE title IS NULL
    UNION ALL
    SELECT *, 'no_chapter' FROM coded ANTI JOIN chapters USING (chapter_no)
    UNION ALL
    SELECT *, 'odd_flag' FROM coded
    WHERE (lower(is_leaf) IN ('true', 'false') AND lower(is_residual) IN ('true', 'false'))
        IS NOT TRUE
    UNION ALL
    SELECT *, 'chapter_conflict' FROM chapters
    QUALIFY title IS DISTINCT FROM first_value(title) OVER (PARTITION BY chapter_no ORDER BY row_no)
)

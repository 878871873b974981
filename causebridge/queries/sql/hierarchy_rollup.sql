WITH seats AS (
    SELECT DISTINCT codigo_tallo_cie11, coalesce(
        (SELECT min(row_no) FROM tree WHERE code = codigo_tallo_cie11),
        (SELECT min(row_no) FROM tree
         WHERE class_kind = 'chapter' AND chapter_no = codigo_tallo_cie11)
    ) AS seat
    FROM resolver
)
SELECT year(fecha)::INT AS year, tree.row_no, code, class_kind,
       coalesce(sum(total) FILTER (distance = 0), 0)::BIGINT AS own_visits,
       coalesce(sum(total), 0)::BIGINT AS visits
FROM clinical JOIN seats USING (codigo_tallo_cie11)
JOIN lineage ON lineage.row_no = seat
JOIN tree ON tree.row_no = ancestor_row_no
WHERE fecha IS NOT NULL GROUP BY ALL

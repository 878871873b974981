SELECT l.row_no, ancestor_row_no, distance, own.code, above.code AS ancestor_code
FROM lineage l
JOIN tree own ON own.row_no = l.row_no
JOIN tree above ON above.row_no = ancestor_row_no
WHERE distance > 0

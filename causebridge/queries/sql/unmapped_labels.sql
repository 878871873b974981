WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY glosa_causa) AS spelling_records FROM unmapped
), ranked AS (
    SELECT glosa_norm, count(*) AS records, count(DISTINCT establecimiento) AS facilities,
           first(glosa_causa ORDER BY spelling_records DESC, glosa_causa) AS example
    FROM uses GROUP BY glosa_norm
)
SELECT *, row_number() OVER ranking AS priority,
       ((SELECT count(codigo_tallo_cie11) FROM curated) + sum(records) OVER ranking)
           / (SELECT count(*) FROM curated) AS coverage_if_added
FROM ranked WINDOW ranking AS (ORDER BY records DESC, glosa_norm)

WITH months AS (
    SELECT establecimiento, date_trunc('month', fecha)::DATE AS month_start, count(*) AS records,
           count(codigo_tallo_cie11) AS mapped
    FROM curated WHERE establecimiento IS NOT NULL AND fecha IS NOT NULL GROUP BY ALL
), culprits AS (
    SELECT establecimiento, date_trunc('month', fecha)::DATE AS month_start, glosa_norm
    FROM unmapped GROUP BY 1, 2, 3
    QUALIFY row_number()
        OVER (PARTITION BY establecimiento, month_start ORDER BY count(*) DESC, glosa_norm) = 1
)
SELECT m.establecimiento, m.month_start, m.records, m.mapped / m.records AS coverage,
       p.month_start AS previous_month, p.mapped / p.records AS previous_coverage,
       glosa_norm AS top_unmapped
FROM months m LEFT JOIN culprits USING (establecimiento, month_start)
ASOF JOIN months p ON p.establecimiento = m.establecimiento AND p.month_start < m.month_start
WHERE 10 * (p.mapped * m.records - m.mapped * p.records) >= m.records * p.records

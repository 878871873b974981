WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line, upper(regexp_replace(
        tipo_establecimiento, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g')) AS kind
    FROM clinical WHERE total IS NOT NULL
), compared AS (
    SELECT own.line, count(*) AS peers,
           list_sort(list(other.total))[(99 * count(*) + 99) // 100] AS p99
    FROM lines own JOIN lines other USING (codigo_tallo_cie11)
    WHERE own.total > 10 AND own.kind IS NOT DISTINCT FROM other.kind AND own.line <> other.line
    GROUP BY 1
)
SELECT registro_id, establecimiento, fecha, codigo_tallo_cie11, total, p99, peers
FROM lines JOIN compared USING (line) WHERE total > 10 * p99::HUGEINT

WITH trials AS (
    SELECT step, raw, records, glosa_norm,
           [raw, text_1, text_2, text_3, text_4][step]
               <> [text_1, text_2, text_3, text_4, glosa_norm][step] AS changed,
           if(step = 1, raw, text_1) AS t1,
           if(step = 2, t1, regexp_replace(t1, '^[ .\-]+', '')) AS t2,
           if(step = 3, t2, regexp_replace(
               t2, '[\t-\r\x{85}\p{Z}]*\([^\n]*?\)[\t-\r\x{85}\p{Z}]*', ' ', 'g')) AS t3,
           if(step = 4, t3, regexp_replace(
               t3, '[\t-\r\x{85}\p{Z}]*[A-Z][0-9][0-9][^\n]*\z', '')) AS t4,
           if(step = 5, t4, regexp_replace(
               upper(t4), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g')) AS t5
    FROM (SELECT glosa_causa AS raw, count(*) AS records FROM emergency_records GROUP BY ALL)
    JOIN (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM normalized) USING (raw)
)
SELECT step, coalesce(sum(records) FILTER (changed), 0)::BIGINT AS records_changed,
       count(*) FILTER (changed) AS spellings_changed,
       coalesce(sum(records) FILTER (a.orden IS NOT NULL AND b.orden IS NULL), 0)::BIGINT
           AS records_lost
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS step) LEFT JOIN trials USING (step)
LEFT JOIN resolver a ON a.glosa_norm = trials.glosa_norm
LEFT JOIN resolver b ON b.glosa_norm = t5
GROUP BY step

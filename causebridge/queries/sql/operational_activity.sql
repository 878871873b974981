WITH activity AS (
    SELECT establecimiento, date_trunc('month', fecha)::DATE AS month_start, glosa_norm,
           coalesce(sum(total), 0)::BIGINT AS amount, count(DISTINCT fecha) AS days_reported
    FROM curated
    WHERE codigo_tallo_cie11 = 'OP00' AND establecimiento IS NOT NULL AND fecha IS NOT NULL
    GROUP BY ALL
), care AS (
    SELECT establecimiento, date_trunc('month', fecha)::DATE AS month_start, sum(total) AS visits
    FROM clinical GROUP BY ALL
)
SELECT activity.*, coalesce(visits, 0)::BIGINT AS clinical_visits,
       amount / nullif(visits, 0) AS per_clinical_visit
FROM activity LEFT JOIN care USING (establecimiento, month_start)

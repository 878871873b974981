SELECT *,
       CASE WHEN week_start >= DATE '2018-12-31' + 21
            THEN avg(visits) OVER (series ROWS 3 PRECEDING) END AS mean_4_weeks,
       lag(visits, 52) OVER series AS visits_year_before
FROM group_weeks WINDOW series AS (PARTITION BY grupo_epidemiologico ORDER BY week_start)

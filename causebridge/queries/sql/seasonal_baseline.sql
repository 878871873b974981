-- Least squares by successive projection: t, the sine and the cosine are taken out in turn.
WITH weeks AS (
    SELECT *, (week_start - DATE '2018-12-31') / 7 AS t,
           sin(2 * pi() * 7 / 365.25 * t) AS s, cos(2 * pi() * 7 / 365.25 * t) AS c,
           if(week_start BETWEEN '2019-01-07' AND '2024-12-23', 1, NULL) AS fit
    FROM group_weeks
), without_trend AS (
    SELECT *,
           visits - regr_intercept(visits, t * fit) OVER g - t * regr_slope(visits, t * fit) OVER g
               AS y1,
           s - regr_intercept(s, t * fit) OVER g - t * regr_slope(s, t * fit) OVER g AS s1,
           c - regr_intercept(c, t * fit) OVER g - t * regr_slope(c, t * fit) OVER g AS c1
    FROM weeks WINDOW g AS (PARTITION BY grupo_epidemiologico)
), without_sine AS (
    SELECT *, y1 - s1 * regr_slope(y1, s1 * fit) OVER g AS y2,
           c1 - s1 * regr_slope(c1, s1 * fit) OVER g AS c2
    FROM without_trend WINDOW g AS (PARTITION BY grupo_epidemiologico)
), errors AS (
    SELECT *, y2 - c2 * regr_slope(y2, c2 * fit) OVER (PARTITION BY grupo_epidemiologico) AS error
    FROM without_sine
)
SELECT grupo_epidemiologico, week_start, visits, visits - error AS expected,
       sqrt(avg(error * error * fit) OVER (PARTITION BY grupo_epidemiologico)) AS typical_error
FROM errors QUALIFY week_start BETWEEN '2024-12-30' AND '2025-12-22'

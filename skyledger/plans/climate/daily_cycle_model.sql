-- The sine's coefficient is the slope on that part of the sine which the cosine leaves unexplained.
-- uses: hourly_means
WITH waves AS (
    SELECT city, avg_temp, cos(2 * pi() * hour(hour AT TIME ZONE 'UTC') / 24) AS c,
           sin(2 * pi() * hour(hour AT TIME ZONE 'UTC') / 24) AS s
    FROM hourly_means
    QUALIFY count(DISTINCT hour(hour AT TIME ZONE 'UTC')) OVER (PARTITION BY city) >= 12
), separated AS (
    SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY city) AS own_part FROM waves
), with_sine AS (
    SELECT *, regr_slope(avg_temp, own_part) OVER (PARTITION BY city) AS b FROM separated
), with_both AS (
    SELECT *, regr_slope(avg_temp - b * s, c) OVER (PARTITION BY city) AS a FROM with_sine
)
SELECT city, count(*) AS hours, avg(avg_temp - a * c - b * s) AS level, max(a) AS cos_coef, max(b) AS sin_coef,
       max(sqrt(a * a + b * b)) AS amplitude, stddev_pop(avg_temp - a * c - b * s) AS rmse
FROM with_both
GROUP BY city

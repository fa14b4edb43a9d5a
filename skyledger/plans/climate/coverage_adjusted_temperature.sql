-- uses: hourly_means
WITH RECURSIVE passes AS (
    SELECT city, region, hour, avg_temp, 1 AS pass, avg(avg_temp) OVER (PARTITION BY city) AS level
    FROM hourly_means
    JOIN cities USING (city)
    WHERE region IS NOT NULL
    UNION ALL
    SELECT city, region, hour, avg_temp, pass + 1, avg(avg_temp - effect) OVER (PARTITION BY city)
    FROM (SELECT *, avg(avg_temp - level) OVER (PARTITION BY region, hour) AS effect FROM passes WHERE pass < 10)
)
SELECT city, region, count(*) AS hours, avg(avg_temp) AS plain_temp, max(level) AS adjusted_temp
FROM passes
WHERE pass = 10
GROUP BY ALL

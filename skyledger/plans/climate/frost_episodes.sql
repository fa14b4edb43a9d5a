-- uses: celsius_readings
WITH frosty AS (
    SELECT city, hour, sum(temp_units) / (count(*) * 1e9) AS mean,
           epoch(hour) - epoch(lag(hour) OVER (PARTITION BY city ORDER BY hour)) IS DISTINCT FROM 3600 AS opens
    FROM celsius_readings
    GROUP BY city, hour
    HAVING sum(temp_units) < 0
)
SELECT city, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS hours,
       min(mean) AS lowest_mean, -sum(mean) AS degree_hours
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY city ORDER BY hour) AS episode FROM frosty)
GROUP BY city, episode

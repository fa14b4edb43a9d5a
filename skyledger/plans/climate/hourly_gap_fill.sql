-- uses: hourly_means
SELECT city, hour, avg_temp, false AS filled FROM hourly_means
UNION ALL
SELECT city, hour + to_hours(step), (avg_temp * (distance - step) + next_temp * step) / distance, true
FROM (
    SELECT *, unnest(range(1, distance)) AS step
    FROM (
        SELECT *, lead(avg_temp) OVER later AS next_temp,
               ((epoch(lead(hour) OVER later) - epoch(hour)) / 3600)::BIGINT AS distance
        FROM hourly_means
        WINDOW later AS (PARTITION BY city ORDER BY hour)
    )
    WHERE distance <= 7
)

-- uses: hourly_conditions
SELECT *, transitions / sum(transitions) OVER (PARTITION BY city, from_main) AS share
FROM (
    SELECT earlier.city, earlier.weather_main AS from_main, later.weather_main AS to_main, count(*) AS transitions
    FROM hourly_conditions AS earlier
    JOIN hourly_conditions AS later ON later.city = earlier.city AND later.hour = earlier.hour + INTERVAL 1 HOUR
    GROUP BY ALL
)

SELECT *, round(10000 * occurrence_count / sum(occurrence_count) OVER (PARTITION BY city)) / 100 AS percentage
FROM (SELECT city, weather_main, weather_description, count(*) AS occurrence_count FROM raw_weather GROUP BY ALL)

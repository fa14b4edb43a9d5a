-- The rows with a city and a measuring time, and that time on the city's own clock.
SELECT raw_weather.*, api_timestamp AT TIME ZONE coalesce(time_zone, 'UTC') AS local_time
FROM raw_weather
LEFT JOIN (SELECT * FROM cities WHERE time_zone IN (SELECT name FROM pg_timezone_names())) USING (city)
WHERE city IS NOT NULL AND api_timestamp IS NOT NULL

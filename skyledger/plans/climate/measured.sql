-- One row per city and measuring time.
SELECT city, api_timestamp, count(*) AS polls, sum(temperature) AS poll_sum, max(temperature) AS temperature,
       min(weather_main) AS weather_main
FROM raw_weather
WHERE city IS NOT NULL AND api_timestamp IS NOT NULL
GROUP BY ALL

SELECT (processing_timestamp AT TIME ZONE 'UTC')::DATE AS day, count(*) AS readings,
       count(*) FILTER (coalesce(city, '') = '') AS no_city, count(*) - count(humidity) AS no_humidity,
       count(*) - count(wind_speed) AS no_wind, count(*) - count(weather_main) AS no_condition,
       count(*) - count(api_timestamp) AS no_time, count(*) FILTER (humidity < 0 OR humidity > 100) AS bad_humidity,
       count(*) FILTER (wind_speed < 0) AS negative_wind,
       count(*) FILTER (api_timestamp > processing_timestamp) AS future_time,
       count(*) - count(DISTINCT raw_weather) AS repeated_rows
FROM raw_weather
GROUP BY ALL

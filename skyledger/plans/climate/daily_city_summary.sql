-- uses: local_readings
SELECT city, local_day, count(*) AS readings, avg(temperature) AS avg_temp, min(temperature) AS min_temp,
       max(temperature) AS max_temp, first(api_timestamp ORDER BY temperature DESC, api_timestamp) AS warmest_at,
       avg(humidity) AS avg_humidity, max(wind_speed) AS max_wind_speed,
       first(weather_main ORDER BY alike DESC, weather_main) AS main_condition
FROM (
    SELECT *, local_time::DATE AS local_day,
           count(weather_main) OVER (PARTITION BY city, local_time::DATE, weather_main) AS alike
    FROM local_readings
)
GROUP BY ALL

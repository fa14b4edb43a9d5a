-- uses: local_readings
SELECT city, hour(local_time)::INTEGER AS local_hour, count(*) AS readings, count(DISTINCT local_time::DATE) AS days,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed
FROM local_readings
GROUP BY ALL

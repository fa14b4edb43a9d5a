-- uses: exact_readings
SELECT city, hour, count(*) FILTER (processing_timestamp < TIMESTAMPTZ '2025-10-25 00:00:00+00') AS archived_rows,
       count(*) - archived_rows AS live_rows, avg(temperature) AS avg_temp, min(temperature) AS min_temp,
       max(temperature) AS max_temp, avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed
FROM exact_readings
GROUP BY city, hour

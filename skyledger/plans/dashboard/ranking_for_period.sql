-- uses: exact_readings
SELECT city, count(*) AS readings,
       round(sum(temp_units) / (count(*) * 1e7)) / 100 AS avg_temp,
       round(min(temp_units) / 1e7) / 100 AS min_temp,
       round(max(temp_units) / 1e7) / 100 AS max_temp,
       round((max(temp_units) - min(temp_units)) / 1e7) / 100 AS temp_range,
       round(sum(wind_units) / (count(wind_units) * 1e7)) / 100 AS avg_wind_speed,
       round(100 * sum(humidity) / count(humidity)) / 100 AS avg_humidity,
       rank() OVER (ORDER BY sum(temp_units) * 1000000000 // count(*) DESC) AS rank_hottest
FROM exact_readings
WHERE api_timestamp >= TIMESTAMPTZ '2025-10-24 14:00:00+00' AND api_timestamp < TIMESTAMPTZ '2025-10-24 22:00:00+00'
GROUP BY city

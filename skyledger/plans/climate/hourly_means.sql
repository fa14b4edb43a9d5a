-- One row per city and UTC hour.
-- uses: exact_readings
SELECT city, hour, sum(temp_units) / (count(*) * 1e9) AS avg_temp, sum(humidity) / count(humidity) AS avg_humidity
FROM exact_readings
WHERE city IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL

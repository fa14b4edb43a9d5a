-- uses: exact_readings
SELECT city, hour, sum(temp_units) / (count(*) * 1e9) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM exact_readings
GROUP BY ALL
ORDER BY city NULLS FIRST, hour NULLS FIRST

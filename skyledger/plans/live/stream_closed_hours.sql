-- uses: exact_readings
SELECT city, hour, count(*) AS readings, sum(temp_units) / (count(*) * 1e9) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM exact_readings
WHERE city IS NOT NULL AND api_timestamp BETWEEN processing_timestamp - INTERVAL 2 HOURS AND processing_timestamp
GROUP BY city, hour
QUALIFY hour + INTERVAL 3 HOURS <= max(max(api_timestamp)) OVER ()

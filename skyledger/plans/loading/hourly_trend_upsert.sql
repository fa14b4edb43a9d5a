-- uses: exact_readings
SELECT city, hour, count(*) AS readings, sum(temp_units) / (count(*) * 1e9) AS avg_temp, min(temperature) AS min_temp,
       max(temperature) AS max_temp, min(load_number) AS first_load, max(load_number) AS last_load
FROM (
    SELECT *, (2 + sign((processing_timestamp AT TIME ZONE 'UTC')::DATE - DATE '2025-10-25'))::INTEGER AS load_number
    FROM exact_readings
)
GROUP BY ALL

-- The placed readings with a possible temperature, in billionths of a degree Celsius even if it came in kelvin.
-- uses: exact_readings
SELECT * REPLACE (if(temperature > 60, temp_units - 273150000000, temp_units) AS temp_units)
FROM exact_readings
WHERE city IS NOT NULL AND hour IS NOT NULL
  AND (temperature BETWEEN -90 AND 60 OR temperature - 273.15 BETWEEN -90 AND 60)

-- The commonest condition of each city and UTC hour.
-- uses: exact_readings
SELECT city, hour, weather_main
FROM exact_readings
WHERE city IS NOT NULL AND hour IS NOT NULL AND weather_main IS NOT NULL
GROUP BY city, hour, weather_main
QUALIFY row_number() OVER (PARTITION BY city, hour ORDER BY count(*) DESC, weather_main) = 1

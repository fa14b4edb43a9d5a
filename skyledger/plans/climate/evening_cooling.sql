-- uses: local_readings
WITH evenings AS (
    SELECT city, local_time::DATE AS local_day, epoch_us(api_timestamp) AS micros, max(temperature) AS temperature
    FROM local_readings
    WHERE hour(local_time) BETWEEN 14 AND 21
    GROUP BY ALL
)
SELECT * EXCLUDE (slope), if(abs(slope) <= 1e-9, 0, slope) AS degrees_per_hour
FROM (
    SELECT city, local_day, count(*) AS measurements, arg_min(temperature, micros) AS first_temp,
           arg_max(temperature, micros) AS last_temp, regr_slope(temperature, elapsed / 3.6e9) AS slope
    FROM (SELECT *, micros - min(micros) OVER (PARTITION BY city, local_day) AS elapsed FROM evenings)
    GROUP BY ALL
)
WHERE measurements >= 3

-- uses: celsius_readings
WITH means AS (
    SELECT city, hour, sum(temp_units) / (count(*) * 1e9) AS avg_temp,
           avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity,
           avg(wind_speed) FILTER (wind_speed BETWEEN 0 AND 115) AS avg_wind_speed
    FROM celsius_readings
    GROUP BY ALL
), felt AS (
    SELECT *, 17.62 * avg_temp / (243.12 + avg_temp) AS exponent,
           ln(nullif(avg_humidity, 0) / 100) + exponent AS gamma,
           243.12 * gamma / (17.62 - gamma) AS dew_point,
           avg_temp + 0.33 * avg_humidity / 100 * 6.112 * exp(exponent) - 0.7 * avg_wind_speed - 4 AS feels_like
    FROM means
)
SELECT * EXCLUDE (exponent, gamma),
       CASE
           WHEN feels_like >= 26 THEN 'Hot'
           WHEN feels_like >= 18 THEN 'Comfortable'
           WHEN feels_like >= 10 THEN 'Cool'
           WHEN feels_like >= 0 THEN 'Cold'
           WHEN feels_like < 0 THEN 'Freezing'
       END AS comfort
FROM felt

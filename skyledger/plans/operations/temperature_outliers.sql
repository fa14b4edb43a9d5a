SELECT *, 0.6745 * (temperature - median_temp) / mad AS score
FROM (
    SELECT *, median(abs(temperature - median_temp)) OVER (PARTITION BY city) AS mad
    FROM (
        SELECT city, api_timestamp, temperature, median(temperature) OVER (PARTITION BY city) AS median_temp
        FROM raw_weather
        WHERE city IS NOT NULL
    )
)
WHERE mad >= 1e-9 AND abs(score) > 3.5

-- uses: measured
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT city, api_timestamp, temperature, row_number() OVER in_order AS place,
           pow(0.5, (epoch_us(api_timestamp) - epoch_us(lag(api_timestamp) OVER in_order)) / 3.6e9) AS memory
    FROM measured
    WINDOW in_order AS (PARTITION BY city ORDER BY api_timestamp)
), smoothing AS (
    SELECT *, temperature AS smoothed FROM numbered WHERE place = 1
    UNION ALL
    SELECT own.*, own.memory * previous.smoothed + (1 - own.memory) * own.temperature
    FROM smoothing AS previous
    JOIN numbered AS own ON own.city = previous.city AND own.place = previous.place + 1
)
SELECT city, api_timestamp, temperature, smoothed FROM smoothing

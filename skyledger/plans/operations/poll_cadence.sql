WITH moments AS (
    SELECT city, true AS is_fetch, epoch_us(ingestion_timestamp) AS micros FROM raw_weather
    UNION
    SELECT city, false, epoch_us(api_timestamp) FROM raw_weather
), pauses AS (
    SELECT city, is_fetch, (micros - lag(micros) OVER (PARTITION BY city, is_fetch ORDER BY micros)) / 1e6 AS seconds
    FROM moments
    WHERE city IS NOT NULL AND micros IS NOT NULL
)
SELECT city, median(seconds) FILTER (is_fetch) AS poll_seconds, max(seconds) FILTER (is_fetch) AS longest_pause_seconds,
       median(seconds) FILTER (NOT is_fetch) AS update_seconds, update_seconds / poll_seconds AS polls_per_update
FROM pauses
WHERE seconds IS NOT NULL
GROUP BY city

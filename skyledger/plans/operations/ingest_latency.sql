SELECT city, stage, count(*) AS readings, count(*) FILTER (delay < 0) AS negative_count,
       quantile_cont(delay, 0.5) AS p50_seconds, quantile_cont(delay, 0.95) AS p95_seconds, max(delay) AS max_seconds
FROM (
    SELECT city, unnest(['fetch', 'transit', 'total']) AS stage, unnest([
        epoch_us(ingestion_timestamp) - epoch_us(api_timestamp),
        epoch_us(processing_timestamp) - epoch_us(ingestion_timestamp),
        epoch_us(processing_timestamp) - epoch_us(api_timestamp)
    ]) / 1e6 AS delay
    FROM raw_weather
)
WHERE delay IS NOT NULL
GROUP BY ALL

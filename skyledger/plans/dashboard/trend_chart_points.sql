-- uses: measured
SELECT city, to_timestamp(floor(epoch(api_timestamp) / 21600) * 21600) AS bucket_start, api_timestamp, temperature
FROM measured
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY city, bucket_start ORDER BY api_timestamp),
    row_number() OVER (PARTITION BY city, bucket_start ORDER BY api_timestamp DESC),
    row_number() OVER (PARTITION BY city, bucket_start ORDER BY temperature, api_timestamp),
    row_number() OVER (PARTITION BY city, bucket_start ORDER BY temperature DESC, api_timestamp)
)

-- uses: checked_responses, checked_messages
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
           - to_hours(if(lead BETWEEN 1800 AND 14 * 3600, floor(lead / 3600 + 0.5), 0)::BIGINT) AS hour,
       count(*) FILTER (place = 'api') AS polled, count(*) FILTER (place = 'api' AND reason IS NULL) AS answered,
       count(*) FILTER (place = 'topic') AS published,
       count(*) FILTER (place = 'topic' AND reason IS NULL) AS accepted, count(*) FILTER (place = 'table') AS stored
FROM (
    SELECT 'api' AS place, fetched_at, reason, 0 AS lead FROM checked_responses
    UNION ALL
    SELECT 'topic', ingestion_timestamp, reason, (epoch_us(ingestion_timestamp) - epoch_us(broker_timestamp)) / 1e6
    FROM checked_messages
    UNION ALL
    SELECT 'table', ingestion_timestamp, NULL, (epoch_us(ingestion_timestamp) - epoch_us(processing_timestamp)) / 1e6
    FROM raw_weather
)
GROUP BY ALL

-- uses: accepted_messages
SELECT *, TIMESTAMPTZ '2025-10-28 00:00:00+00' AS processing_timestamp
FROM (
    SELECT * EXCLUDE (topic_partition, topic_offset, broker_timestamp) FROM accepted_messages
    EXCEPT
    SELECT * EXCLUDE (processing_timestamp) FROM raw_weather
)

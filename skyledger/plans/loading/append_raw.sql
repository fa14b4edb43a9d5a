-- uses: accepted_messages
SELECT * FROM raw_weather
UNION ALL
SELECT * EXCLUDE (topic_partition, topic_offset, broker_timestamp), TIMESTAMPTZ '2025-10-28 00:00:00+00'
FROM accepted_messages

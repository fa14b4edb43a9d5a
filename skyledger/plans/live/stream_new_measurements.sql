-- uses: accepted_messages
SELECT DISTINCT * EXCLUDE (topic_partition, topic_offset, broker_timestamp, ingestion_timestamp)
FROM accepted_messages
WHERE city IS NOT NULL AND api_timestamp IS NOT NULL

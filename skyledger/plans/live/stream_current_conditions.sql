-- uses: accepted_messages
SELECT * EXCLUDE (topic_partition, topic_offset, broker_timestamp)
FROM accepted_messages
WHERE city IS NOT NULL AND api_timestamp <= broker_timestamp + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY city ORDER BY api_timestamp DESC, broker_timestamp DESC, topic_partition DESC, topic_offset DESC
) = 1

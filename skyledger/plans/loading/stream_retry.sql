-- uses: accepted_messages
SELECT * EXCLUDE (topic_partition, topic_offset, broker_timestamp) FROM accepted_messages

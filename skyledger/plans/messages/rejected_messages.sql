-- uses: checked_messages
SELECT topic_partition, topic_offset, coalesce(city, 'UNKNOWN') AS city, reason, value
FROM checked_messages
WHERE reason IS NOT NULL

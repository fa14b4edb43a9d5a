SELECT topic_partition, count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
       max(in_minute) AS peak_per_minute, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       last_offset - first_offset + 1 - messages AS missing_offsets,
       100 * messages / (SELECT count(*) FROM topic_messages) AS percentage
FROM (
    SELECT *, count(*) OVER (PARTITION BY topic_partition, floor(epoch(broker_timestamp) / 60)) AS in_minute
    FROM topic_messages
)
GROUP BY topic_partition

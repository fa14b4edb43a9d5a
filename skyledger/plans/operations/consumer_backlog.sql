-- uses: saved_positions
SELECT group_id, topic_partition, next_offset, count(*) FILTER (pending) AS pending_messages,
       min(broker_timestamp) FILTER (pending) AS oldest_pending_at
FROM (
    SELECT *, coalesce(topic_offset >= next_offset, true) AS pending
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id FROM topic_messages)
    LEFT JOIN saved_positions USING (group_id, topic_partition)
)
GROUP BY ALL

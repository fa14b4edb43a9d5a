WITH spans AS (
    SELECT topic_partition, date_trunc('hour', min(broker_timestamp) AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS since,
           greatest((SELECT max(broker_timestamp) FROM topic_messages), (SELECT max(committed_at) FROM offset_commits))
               AS until
    FROM topic_messages
    GROUP BY topic_partition
), hours AS (
    SELECT group_id, topic_partition, unnest(generate_series(since, until, INTERVAL 1 HOUR)) AS hour
    FROM spans, (SELECT DISTINCT group_id FROM offset_commits)
), held AS (
    SELECT group_id, topic_partition, hour, min(topic_offset) AS first_offset, max(topic_offset) + 1 AS end_offset
    FROM hours
    JOIN topic_messages USING (topic_partition)
    WHERE broker_timestamp < hour + INTERVAL 1 HOUR
    GROUP BY ALL
), saved AS (
    SELECT group_id, topic_partition, hour,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM hours
    JOIN offset_commits USING (group_id, topic_partition)
    WHERE committed_at < hour + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT group_id, topic_partition, hour, end_offset, next_offset,
       greatest(end_offset - greatest(next_offset, first_offset), 0) AS lag
FROM held
LEFT JOIN saved USING (group_id, topic_partition, hour)

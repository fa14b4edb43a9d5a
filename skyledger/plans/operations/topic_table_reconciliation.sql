-- uses: accepted_messages
SELECT *, CASE WHEN topic_count = 0 THEN 'unexpected' WHEN table_count < topic_count THEN 'lost' ELSE 'doubled' END
          AS status
FROM (
    SELECT * EXCLUDE (in_topic), count(*) FILTER (in_topic) AS topic_count,
           count(*) FILTER (NOT in_topic) AS table_count
    FROM (
        SELECT * EXCLUDE (topic_partition, topic_offset, broker_timestamp), true AS in_topic FROM accepted_messages
        UNION ALL
        SELECT * EXCLUDE (processing_timestamp), false FROM raw_weather
    )
    WHERE (ingestion_timestamp AT TIME ZONE 'UTC')::DATE = DATE '2025-10-26'
    GROUP BY ALL
)
WHERE topic_count <> table_count

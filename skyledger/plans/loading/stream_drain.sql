-- uses: checked_messages
SELECT topic_partition, count(*) AS messages, count(*) - count(reason) AS rows_written, count(reason) AS rejected,
       max(topic_offset) + 1 AS next_offset
FROM checked_messages
GROUP BY topic_partition

-- Each reader group's latest commit per partition.
SELECT group_id, topic_partition, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
FROM offset_commits
GROUP BY ALL

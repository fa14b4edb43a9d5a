SELECT *, from_offset - to_offset AS replayed_offsets
FROM (
    SELECT group_id, topic_partition, committed_at AS rewound_at,
           lag(max(next_offset)) OVER (PARTITION BY group_id, topic_partition ORDER BY committed_at) AS from_offset,
           max(next_offset) AS to_offset
    FROM offset_commits
    GROUP BY group_id, topic_partition, committed_at
)
WHERE to_offset < from_offset

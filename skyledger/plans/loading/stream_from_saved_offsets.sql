-- uses: accepted_messages, saved_positions
SELECT accepted_messages.* EXCLUDE (broker_timestamp)
FROM accepted_messages
LEFT JOIN (SELECT * FROM saved_positions WHERE group_id = 'archive_loader') USING (topic_partition)
WHERE next_offset IS NULL OR topic_offset >= next_offset

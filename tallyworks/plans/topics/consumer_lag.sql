WITH latest AS (
    SELECT group_name, topic, partition_id, arg_max(until_offset, commit_id) AS next_offset
    FROM offset_commits GROUP BY ALL
)
SELECT group_name, topic, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread,
    min(appended_at) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread_at
FROM (SELECT DISTINCT group_name, topic FROM offset_commits)
JOIN messages USING (topic)
LEFT JOIN latest USING (group_name, topic, partition_id)
GROUP BY ALL

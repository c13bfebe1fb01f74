WITH starts AS (
    SELECT topic, partition_id, arg_max(from_offset, commit_id) AS start_offset
    FROM offset_commits WHERE group_name = 'archiver' GROUP BY ALL
)
SELECT topic, partition_id, msg_offset, msg_value
FROM messages LEFT JOIN starts USING (topic, partition_id)
WHERE topic = 'actions' AND (start_offset IS NULL OR msg_offset >= start_offset)

SELECT commit_id, group_name, topic, partition_id, lag(commit_id) OVER consumer AS previous_commit_id,
    CASE
        WHEN from_offset = lag(from_offset) OVER consumer AND until_offset = lag(until_offset) OVER consumer
            THEN 'repeat'
        WHEN from_offset > lag(until_offset) OVER consumer THEN 'gap'
        WHEN from_offset < lag(until_offset) OVER consumer THEN 'overlap'
    END AS finding,
    from_offset - lag(until_offset) OVER consumer AS distance
FROM offset_commits
WINDOW consumer AS (PARTITION BY group_name, topic, partition_id ORDER BY commit_id)
QUALIFY finding IS NOT NULL

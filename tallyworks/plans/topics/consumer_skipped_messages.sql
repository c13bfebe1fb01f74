WITH ranges AS (
    SELECT group_name, topic, partition_id, commit_id AS next_commit_id,
        max(until_offset) OVER earlier AS gap_start, from_offset AS gap_end
    FROM offset_commits
    WHERE from_offset < until_offset
    WINDOW earlier AS (
        PARTITION BY group_name, topic, partition_id ORDER BY from_offset, commit_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY gap_start < gap_end
)
SELECT group_name, topic, partition_id, gap_start AS from_offset, gap_end AS until_offset, next_commit_id,
    count(DISTINCT msg_offset) AS messages
FROM ranges JOIN broker_messages USING (topic, partition_id)
WHERE msg_offset >= gap_start AND msg_offset < gap_end
GROUP BY ALL

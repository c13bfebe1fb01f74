WITH partitions AS (
    SELECT topic, partition_id, count(DISTINCT msg_offset) AS messages, count(*) - messages AS redeliveries,
        max(msg_offset) - min(msg_offset) + 1 - messages AS missing_offsets,
        count(DISTINCT msg_offset) FILTER (msg_key IS NULL) AS keyless
    FROM broker_messages GROUP BY topic, partition_id
), top_keys AS (
    SELECT topic, partition_id, msg_key AS top_key, count(*) AS key_messages
    FROM messages WHERE msg_key IS NOT NULL GROUP BY topic, partition_id, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY count(*) DESC, msg_key) = 1
)
SELECT partitions.*, top_key, coalesce(key_messages, 0) AS top_key_messages,
    messages / sum(messages) OVER (PARTITION BY topic) AS topic_share
FROM partitions LEFT JOIN top_keys USING (topic, partition_id)

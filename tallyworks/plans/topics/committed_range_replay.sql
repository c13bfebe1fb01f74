SELECT commit_id, count(msg_offset) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(bytes), 0)::BIGINT AS value_bytes
FROM offset_commits AS range
LEFT JOIN (SELECT DISTINCT topic, partition_id, msg_offset, strlen(msg_value) AS bytes FROM broker_messages) AS log
    ON log.topic = range.topic AND log.partition_id = range.partition_id
    AND msg_offset >= from_offset AND msg_offset < until_offset
GROUP BY commit_id

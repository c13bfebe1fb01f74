SELECT topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
    count(*) AS deliveries
FROM broker_messages
GROUP BY topic, partition_id

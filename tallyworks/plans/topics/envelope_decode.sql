SELECT topic, partition_id, msg_offset,
    CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN length(msg_value) < 10 THEN 'short'
        WHEN NOT json_valid(msg_value) THEN 'bad_json'
        WHEN json_type(msg_value) <> 'OBJECT' THEN 'bad_json'
        WHEN payload IS NULL THEN 'no_payload'
        ELSE 'ok'
    END AS status,
    payload
FROM messages

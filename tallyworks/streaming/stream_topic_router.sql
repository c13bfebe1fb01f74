WITH records AS (
    SELECT topic, partition_id, msg_offset, true AS is_record FROM visit_deliveries
    UNION SELECT topic, partition_id, msg_offset, true FROM request_deliveries
    UNION SELECT topic, partition_id, msg_offset, true FROM action_deliveries
)
SELECT topic,
    CASE
        WHEN topic NOT IN ('access', 'weblog', 'actions') THEN 'unknown_topic'
        WHEN length(msg_value) < 10 THEN 'short'
        WHEN payload IS NULL THEN 'no_payload'
        WHEN is_record THEN 'ok'
        ELSE 'malformed'
    END AS outcome,
    count(*) AS deliveries
FROM deliveries LEFT JOIN records USING (topic, partition_id, msg_offset)
GROUP BY ALL

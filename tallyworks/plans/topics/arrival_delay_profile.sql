WITH records AS (
    SELECT topic, partition_id, msg_offset, appended_at, visited_at AS own_time FROM visit_deliveries
    UNION SELECT topic, partition_id, msg_offset, appended_at, requested_at FROM request_deliveries
    UNION SELECT topic, partition_id, msg_offset, appended_at, acted_at FROM action_deliveries
), delays AS (
    SELECT topic, date_sub('minute', own_time, date_trunc('minute', appended_at)) AS delay_minutes,
        count(*) AS records
    FROM records GROUP BY ALL
)
SELECT *,
    sum(records) OVER (PARTITION BY topic ORDER BY delay_minutes) / sum(records) OVER (PARTITION BY topic)
        AS share_within
FROM delays

SELECT topic, interval_start, row_number() OVER (batch ORDER BY partition_id, msg_offset)::INTEGER AS place,
    partition_id, msg_offset, msg_value, count(*) OVER batch > 10 AS has_more
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, appended_at) AS interval_start FROM messages)
WINDOW batch AS (PARTITION BY topic, interval_start)
QUALIFY place <= 10

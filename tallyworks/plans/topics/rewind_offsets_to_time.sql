WITH hourly AS (
    SELECT topic, partition_id, date_trunc('hour', appended_at) AS appended_hour,
        min(msg_offset) AS lowest, max(msg_offset) AS highest
    FROM broker_messages GROUP BY ALL
)
SELECT topic, partition_id, hour_start,
    coalesce(min(lowest) FILTER (appended_hour >= hour_start), max(highest) + 1) AS start_offset
FROM (SELECT *, unnest((SELECT list(DISTINCT appended_hour) FROM hourly)) AS hour_start FROM hourly)
GROUP BY ALL

SELECT slot_start,
    count(*) FILTER (received_at < slot_start + INTERVAL 15 MINUTE) AS on_time,
    count(*) FILTER (received_at >= slot_start + INTERVAL 15 MINUTE) AS late
FROM visits
GROUP BY slot_start

SELECT slot_city AS row_key, time_bucket(INTERVAL 10 SECOND, appended_at) AS interval_start,
    count(*)::VARCHAR AS cell_value
FROM action_deliveries
GROUP BY slot_city, interval_start
QUALIFY interval_start = max(interval_start) OVER (PARTITION BY slot_city)

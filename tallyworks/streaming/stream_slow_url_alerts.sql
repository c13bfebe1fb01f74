SELECT requested_at - to_minutes(minute(requested_at) % 5 + back) AS window_start, url, count(*) AS hits,
    (sum(latency_ms) // count(*))::INTEGER AS mean_ms
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM request_deliveries)
GROUP BY window_start, url
HAVING hits >= 3 AND mean_ms >= 500

SELECT log_date, url, count(*) AS hits, sum(latency_ms)::BIGINT AS total_ms, max(latency_ms) AS max_ms,
    (total_ms // hits)::INTEGER AS mean_ms
FROM requests
GROUP BY log_date, url

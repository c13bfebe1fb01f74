SELECT url, count(*) AS records, (sum(latency_ms) // count(*))::INTEGER AS mean_ms,
    sum(latency_ms) / count(*) AS exact_mean_ms
FROM guarded_latencies
GROUP BY url

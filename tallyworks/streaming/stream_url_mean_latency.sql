SELECT url, count(*) AS hits, (sum(latency_ms) // count(*))::INTEGER AS mean_ms
FROM weblog_fields
WHERE topic IS NOT NULL AND latency_ms IS NOT NULL
GROUP BY url

SELECT url, (sum(latency_ms) // count(*))::INTEGER AS mean_ms, '(' || url || ',' || mean_ms || ')' AS report_line
FROM weblog_fields
WHERE topic IS NULL AND latency_ms IS NOT NULL
GROUP BY url

SELECT url, halved_ms, '(' || url || ',' || halved_ms || ')' AS report_line
FROM (
    SELECT url,
        list_reduce(list(latency_ms::BIGINT ORDER BY line_no), lambda a, b: (a + b) // 2)::INTEGER AS halved_ms
    FROM guarded_latencies
    GROUP BY url
)

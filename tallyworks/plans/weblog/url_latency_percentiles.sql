SELECT url, hits, sorted[1] AS min_ms, sorted[(50 * hits + 99) // 100] AS p50_ms,
    sorted[(95 * hits + 99) // 100] AS p95_ms, sorted[(99 * hits + 99) // 100] AS p99_ms, sorted[hits] AS max_ms
FROM (SELECT url, count(*) AS hits, list(latency_ms ORDER BY latency_ms) AS sorted FROM requests GROUP BY url)

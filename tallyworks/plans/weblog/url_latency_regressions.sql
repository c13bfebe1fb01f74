WITH medians AS (
    SELECT url, log_date, count(*) AS hits, list(latency_ms ORDER BY latency_ms)[(count(*) + 1) // 2] AS median_ms
    FROM requests GROUP BY url, log_date HAVING hits >= 5
)
SELECT later.*, earlier.hits AS previous_hits, earlier.median_ms AS previous_median_ms
FROM medians AS later
JOIN medians AS earlier ON earlier.url = later.url AND earlier.log_date = later.log_date - 1
WHERE earlier.median_ms > 0 AND later.median_ms >= 2 * earlier.median_ms::BIGINT

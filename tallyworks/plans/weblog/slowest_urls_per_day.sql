SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY mean_ms DESC, url)::INTEGER AS place,
    url, hits, mean_ms
FROM (
    SELECT log_date, url, count(*) AS hits, (sum(latency_ms) // count(*))::INTEGER AS mean_ms
    FROM requests GROUP BY log_date, url HAVING hits >= 5
)
QUALIFY place <= 10

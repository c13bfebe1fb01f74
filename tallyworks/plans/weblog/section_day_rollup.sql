SELECT ['date_section', 'date', 'section', 'all'][grouping(log_date, section) + 1] AS level, log_date, section,
    count(*) AS hits, count(DISTINCT client) AS clients, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
    (sum(latency_ms) // count(*))::INTEGER AS mean_ms
FROM (SELECT *, split_part(split_part(url, '/', 2), '?', 1) AS section FROM requests)
GROUP BY CUBE (log_date, section)
HAVING hits > 0

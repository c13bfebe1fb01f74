WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER clicks + INTERVAL 30 MINUTE AS opens
    FROM requests WINDOW clicks AS (PARTITION BY client ORDER BY requested_at, line_no)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client ORDER BY requested_at, line_no) AS session_no
    FROM marked
)
SELECT client, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS hits,
    first(url ORDER BY requested_at, line_no) AS entry_url, last(url ORDER BY requested_at, line_no) AS exit_url,
    sum(latency_ms)::BIGINT AS total_ms
FROM numbered
GROUP BY client, session_no

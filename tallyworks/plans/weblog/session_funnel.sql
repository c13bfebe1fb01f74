WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER clicks + INTERVAL 30 MINUTE AS opens
    FROM requests WINDOW clicks AS (PARTITION BY client ORDER BY requested_at, line_no)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client ORDER BY requested_at, line_no) AS session_no
    FROM marked
), steps (step, url, pattern) AS (
    VALUES (1, '/index.html', '%1%'), (2, '/search', '%1%2%'), (3, '/cart/', '%1%2%3%')
), trails AS (
    SELECT min(requested_at)::DATE AS session_date,
        string_agg(coalesce(step, 0), '' ORDER BY requested_at, line_no) AS trail
    FROM numbered LEFT JOIN steps USING (url)
    GROUP BY client, session_no
), counted AS (
    SELECT session_date, step, url, count(*) FILTER (trail LIKE pattern) AS sessions, count(*) AS started
    FROM trails, steps GROUP BY ALL
)
SELECT session_date, step, url, sessions,
    sessions / nullif(lag(sessions, 1, started) OVER (PARTITION BY session_date ORDER BY step), 0) AS conversion
FROM counted

WITH marked AS (
    SELECT user_id, acted_at,
        acted_at > lag(acted_at) OVER (PARTITION BY user_id ORDER BY acted_at) + INTERVAL 30 MINUTE AS opens
    FROM action_deliveries
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY acted_at) AS session_no FROM marked
)
SELECT user_id, min(acted_at) AS started_at, max(acted_at) AS ended_at, count(*) AS actions
FROM numbered
GROUP BY user_id, session_no

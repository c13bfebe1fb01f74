SELECT user_id, count(*) AS actions, count(*) FILTER (action = 'w') AS write_count,
    min(acted_at) AS first_at, max(acted_at) AS last_at,
    last(action ORDER BY acted_at, appended_at, partition_id, msg_offset) AS last_action
FROM action_deliveries
GROUP BY user_id

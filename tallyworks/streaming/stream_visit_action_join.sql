SELECT visit.partition_id, visit.msg_offset, visit.user_id, visited_at,
    count(acted_at) AS actions, min(acted_at) AS first_action_at
FROM (SELECT DISTINCT partition_id, msg_offset, user_id, visited_at FROM visit_deliveries) AS visit
LEFT JOIN action_messages AS message
    ON message.user_id = visit.user_id AND acted_at BETWEEN visited_at AND visited_at + INTERVAL 5 MINUTE
WHERE visit.user_id <> ''
GROUP BY ALL

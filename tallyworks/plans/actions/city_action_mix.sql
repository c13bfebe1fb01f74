SELECT acted_at::DATE AS action_date, city,
    count(*) FILTER (action = 'r') AS read_count,
    count(*) FILTER (action = 'w') AS write_count,
    count(*) FILTER (action NOT IN ('r', 'w')) AS other_count,
    write_count / count(*) AS write_share
FROM action_messages
GROUP BY action_date, city

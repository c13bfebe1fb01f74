SELECT city, row_number() OVER (PARTITION BY city ORDER BY actions DESC, user_id)::INTEGER AS place,
    user_id, actions, actions / sum(actions) OVER (PARTITION BY city) AS city_share
FROM (SELECT city, user_id, count(*) AS actions FROM action_messages GROUP BY ALL)
QUALIFY place <= 10

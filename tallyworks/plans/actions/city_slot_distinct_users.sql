SELECT slot_start, city, count(DISTINCT user_id) AS users, count(*) AS actions FROM action_deliveries GROUP BY ALL

SELECT user_id, written_at IS NOT NULL AS found, city, written_at
FROM (SELECT DISTINCT msg_key AS user_id FROM broker_messages WHERE topic = 'actions' AND msg_key IS NOT NULL)
LEFT JOIN user_cities USING (user_id)

SELECT slot_start, coalesce(version.city, 'null') AS city, count(*) AS actions
FROM action_messages AS message
ASOF LEFT JOIN city_versions AS version ON version.user_id = message.user_id AND version.written_at <= message.acted_at
GROUP BY ALL

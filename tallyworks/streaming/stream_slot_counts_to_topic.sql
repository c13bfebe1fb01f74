SELECT slot_key, count(*) AS records, 'cunchu' AS out_topic, 'key' AS out_key,
    '(' || slot_key || ',' || count(*) || ')' AS out_value
FROM (
    SELECT
        CASE
            WHEN length(msg_value) < 10 THEN '1'
            WHEN len(f) = 7 AND visited_at IS NOT NULL THEN slot_label
            WHEN payload IS NOT NULL THEN 'NAN'
        END AS slot_key
    FROM access_fields WHERE topic IS NOT NULL
)
WHERE slot_key IS NOT NULL
GROUP BY slot_key

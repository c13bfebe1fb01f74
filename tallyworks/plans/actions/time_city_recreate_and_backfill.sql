SELECT slot_city AS row_key, 'info' AS col_family, 'city' AS qualifier, count(*)::VARCHAR AS cell_value
FROM action_messages
GROUP BY slot_city

SELECT strftime(slot_start, '%Y-%m-%d %-H:%M') || ' ' || city AS row_key, 'info' AS col_family,
    'city' AS qualifier, printf('%08X', count(*)) AS value_hex
FROM visits
GROUP BY slot_start, city

SELECT slot_label, count(*) AS records FROM access_fields WHERE topic IS NULL AND visited_at IS NOT NULL GROUP BY ALL

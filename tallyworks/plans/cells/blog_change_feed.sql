SELECT mutation_id, row_key, col_family, qualifier,
    CASE
        WHEN new_value IS NOT NULL AND old_value IS NULL THEN 'insert'
        WHEN new_value <> old_value THEN 'update'
        WHEN new_value IS NULL AND old_value IS NOT NULL THEN 'delete'
        ELSE 'none'
    END AS effect,
    old_value, new_value
FROM (
    SELECT *, cell_value AS new_value, lag(cell_value) OVER cell AS old_value
    FROM blog_events WINDOW cell AS (PARTITION BY row_key, col_family, qualifier ORDER BY mutation_id NULLS FIRST)
)
WHERE mutation_id IS NOT NULL

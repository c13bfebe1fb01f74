WITH current_cells AS (
    SELECT 'user_city' AS table_name, row_key, col_family, qualifier, cell_value
    FROM user_city_cells WHERE col_family = 'info'
    QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY written_at DESC) = 1
    UNION ALL
    SELECT 'blog', row_key, col_family, qualifier, cell_value
    FROM blog_events WHERE col_family = 'artitle'
    QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY mutation_id DESC NULLS LAST) = 1
)
SELECT table_name, dense_rank() OVER (PARTITION BY table_name ORDER BY row_key) AS row_place,
    row_key, col_family, qualifier, cell_value
FROM current_cells WHERE cell_value IS NOT NULL

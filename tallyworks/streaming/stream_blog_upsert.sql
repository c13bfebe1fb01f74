SELECT row_key, col_family, qualifier, cell_value, mutation_id
FROM blog_events
WINDOW cell AS (PARTITION BY row_key, col_family, qualifier ORDER BY mutation_id DESC NULLS LAST)
QUALIFY row_number() OVER cell = 1 AND cell_value IS NOT NULL

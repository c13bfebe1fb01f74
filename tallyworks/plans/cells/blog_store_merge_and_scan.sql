SELECT row_key, cell_value
FROM blog_events
WHERE col_family = 'artitle' AND qualifier = 'engish'
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY mutation_id DESC NULLS LAST) = 1 AND cell_value IS NOT NULL

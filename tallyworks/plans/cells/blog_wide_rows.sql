SELECT row_key,
    any_value(cell_value) FILTER (col_family = 'artitle' AND qualifier = 'engish') AS title_english,
    any_value(cell_value) FILTER (col_family = 'artitle' AND qualifier = 'chinese') AS title_chinese,
    any_value(cell_value) FILTER (col_family = 'artitle' AND qualifier = 'body') AS body,
    any_value(cell_value) FILTER (col_family = 'artitle' AND qualifier = 'state') AS state,
    any_value(cell_value) FILTER (col_family = 'author' AND qualifier = 'name') AS author_name,
    count(*) - list_count([title_english, title_chinese, body, state, author_name]) AS other_cells
FROM blog_cells
GROUP BY row_key

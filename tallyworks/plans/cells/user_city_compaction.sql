SELECT row_key, col_family, qualifier, arg_max(cell_value, written_at) AS cell_value,
    max(written_at) AS written_at, count(*) - 1 AS versions_dropped
FROM user_city_cells
GROUP BY row_key, col_family, qualifier

SELECT row_key, city, 'rowkey:' || row_key || ',columnFamily:info:city,value:' || coalesce(city, 'null') AS printed
FROM (SELECT DISTINCT row_key FROM user_city_cells WHERE col_family = 'info')
LEFT JOIN user_cities ON user_id = row_key

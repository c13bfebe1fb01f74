SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS interval_start,
    count(*) AS line_count,
    count(*) FILTER (bad) AS bad_lines,
    min(line_no) FILTER (bad) AS first_bad_line_no,
    NOT bool_or(bad) AS accepted
FROM (SELECT *, len(f) <> 7 OR visited_at IS NULL AS bad FROM access_fields WHERE topic IS NULL)
GROUP BY interval_start

WITH checked (source, line_no, reason, line_text) AS (
    SELECT 'emp_lines', line_no, CASE WHEN len(f) < 4 THEN 'field_count' END, line_text FROM employee_fields
    UNION ALL
    SELECT 'dept_lines', line_no, CASE WHEN len(f) < 3 THEN 'field_count' END, line_text FROM department_fields
    UNION ALL
    SELECT 'people_lines', line_no,
        CASE WHEN len(f) < 3 THEN 'field_count' WHEN age IS NULL THEN 'bad_number' END, line_text
    FROM people_fields
    UNION ALL
    SELECT 'weblog_lines', line_no,
        CASE
            WHEN len(f) < 6 THEN 'field_count'
            WHEN requested_at IS NULL THEN 'bad_time'
            WHEN NOT starts_with(url, '/') THEN 'bad_url'
            WHEN latency_ms IS NULL THEN 'bad_number'
        END, line_text
    FROM weblog_fields WHERE topic IS NULL
    UNION ALL
    SELECT 'access_lines', line_no,
        CASE WHEN len(f) <> 7 THEN 'field_count' WHEN visited_at IS NULL THEN 'bad_time' END, line_text
    FROM access_fields WHERE topic IS NULL
)
SELECT * FROM checked WHERE reason IS NOT NULL

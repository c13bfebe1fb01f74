WITH bad (inputs, place, source, line_no, line_text) AS (
    SELECT 'staff', 1, 'emp_lines', line_no, line_text FROM employee_fields WHERE len(f) < 4
    UNION ALL SELECT 'staff', 2, 'dept_lines', line_no, line_text FROM department_fields WHERE len(f) < 3
    UNION ALL SELECT 'people', 1, 'people_lines', line_no, line_text FROM people_fields WHERE age IS NULL
    UNION ALL SELECT 'log', 1, 'weblog_lines', line_no, line_text
    FROM weblog_fields WHERE topic IS NULL AND latency_ms IS NULL
    UNION ALL SELECT 'guarded log', 1, 'weblog_lines', line_no, line_text
    FROM weblog_lines ANTI JOIN guarded_latencies USING (line_no)
), first_bad AS (
    SELECT *, count(*) OVER (PARTITION BY inputs) AS bad_lines
    FROM bad QUALIFY row_number() OVER (PARTITION BY inputs ORDER BY place, line_no) = 1
), staff AS (
    FROM employees JOIN departments USING (dno)
), jobs (job, inputs, results) AS (
    SELECT 'emp_dept_export', 'staff', count(*) FROM staff
    UNION ALL SELECT 'male_headcount_by_dept', 'staff', count(DISTINCT dname) FROM staff WHERE esex = 'M'
    UNION ALL SELECT 'letter_m_headcount_by_dept', 'staff', count(DISTINCT dname)
    FROM staff WHERE contains(concat_ws(',', eno, ename, esex, dname, daddr), 'M')
    UNION ALL SELECT 'people_sorted_by_name', 'people', count(age) FROM people_fields
    UNION ALL SELECT 'url_mean_latency_report', 'log', count(DISTINCT url)
    FROM weblog_fields WHERE topic IS NULL AND latency_ms IS NOT NULL
    UNION ALL SELECT 'url_halving_latency_report', 'guarded log', count(DISTINCT url) FROM guarded_latencies
)
SELECT job, attempt, bad_lines IS NULL AS succeeded, coalesce(bad_lines, 0) AS bad_lines, source AS bad_source,
    line_no AS bad_line_no, line_text AS bad_line_text, if(source IS NULL, results, 0) AS rows_written
FROM (SELECT *, unnest(['raw', 'cleaned']) AS attempt FROM jobs) runs
LEFT JOIN first_bad ON runs.inputs = first_bad.inputs AND attempt = 'raw'

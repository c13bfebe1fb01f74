SELECT 'repeated_eno' AS issue, eno AS key_value, count(*) AS line_count
FROM employees GROUP BY eno HAVING count(*) > 1
UNION ALL
SELECT 'repeated_dno', dno, count(*) FROM departments GROUP BY dno HAVING count(*) > 1
UNION ALL
SELECT 'unknown_dno', dno, count(*) FROM employees ANTI JOIN departments USING (dno) GROUP BY dno
UNION ALL
SELECT 'unstaffed_dno', dno, count(*) FROM departments ANTI JOIN employees USING (dno) GROUP BY dno

SELECT dno, dname, count(eno) AS employees,
    count(*) FILTER (esex = 'M') AS male,
    count(*) FILTER (esex = 'F') AS female,
    count(*) FILTER (esex NOT IN ('M', 'F')) AS other_sex
FROM (FROM departments QUALIFY line_no = max(line_no) OVER (PARTITION BY dno))
LEFT JOIN (FROM employees QUALIFY line_no = max(line_no) OVER (PARTITION BY eno)) USING (dno)
GROUP BY dno, dname

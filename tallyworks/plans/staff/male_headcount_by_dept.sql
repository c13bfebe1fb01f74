SELECT dname, count(*) AS number FROM employees JOIN departments USING (dno) WHERE esex = 'M' GROUP BY dname

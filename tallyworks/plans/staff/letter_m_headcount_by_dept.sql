SELECT dname AS name, count(*)::INTEGER AS count
FROM employees JOIN departments USING (dno)
WHERE contains(concat_ws(',', eno, ename, esex, dname, daddr), 'M')
GROUP BY dname

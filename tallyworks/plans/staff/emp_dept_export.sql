SELECT eno, ename, esex, dname, daddr FROM employees JOIN departments USING (dno)

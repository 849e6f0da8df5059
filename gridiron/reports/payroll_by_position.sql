-- What payroll_by_position returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT sum(salary) AS totalsalary, pos, count(salary) AS totalpperpos,
       CASE WHEN count(salary) > 0 THEN sum(salary) / count(salary) END AS salperpos
FROM salaries GROUP BY pos ORDER BY salperpos DESC

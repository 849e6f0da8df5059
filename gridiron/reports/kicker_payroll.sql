-- What kicker_payroll returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT sum(salary) AS kickersal, count(*) AS totalks, sum(salary) / count(*) AS kickersalpp
FROM salaries WHERE pos = 'K'

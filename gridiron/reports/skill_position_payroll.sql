-- What skill_position_payroll returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT sum(salary) AS kickersal, count(*) AS totalp, sum(salary) / count(*) AS salpp
FROM salaries WHERE pos IN ('QB', 'RB', 'WR', 'TE')

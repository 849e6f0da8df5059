-- What salary_history returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT name, pos, team, salary, year FROM salaries
WHERE name IN (SELECT name FROM watch_names)
ORDER BY name DESC, year ASC

-- What read_salaries returns, stated in DuckDB SQL over the typed salaries.
SELECT name, pos, team, salary, year FROM salaries

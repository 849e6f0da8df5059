-- What repeated_lines returns, stated in DuckDB SQL over the parsed lines and plays.
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files
FROM lines WHERE kept GROUP BY value HAVING count(*) > 1

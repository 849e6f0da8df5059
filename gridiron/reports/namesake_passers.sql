-- What namesake_passers returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT qb, year, count(DISTINCT offense) AS teams, count(*) AS plays
FROM plays WHERE playtype IN ('PASS', 'INTERCEPTION') AND qb <> '' AND offense <> ''
GROUP BY qb, year HAVING count(DISTINCT offense) >= 2

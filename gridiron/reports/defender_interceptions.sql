-- What defender_interceptions returns, stated in DuckDB SQL over plays.
SELECT defensiveplayer1 AS defender, year, count(*) AS interceptions
FROM plays
WHERE playtype = 'INTERCEPTION' AND defensiveplayer1 IS NOT NULL AND defensiveplayer1 <> ''
GROUP BY defensiveplayer1, year
ORDER BY year, interceptions DESC, defender

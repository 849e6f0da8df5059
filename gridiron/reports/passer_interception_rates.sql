-- What passer_interception_rates returns, stated in DuckDB SQL over plays.
SELECT qb, count(*) AS attempts, count(*) FILTER (WHERE playtype = 'INTERCEPTION') AS interceptions,
       (count(*) FILTER (WHERE playtype = 'INTERCEPTION')) / count(*) AS int_rate
FROM plays
WHERE playtype IN ('PASS', 'INTERCEPTION') AND qb IS NOT NULL AND qb <> ''
GROUP BY qb
HAVING count(*) >= 100
ORDER BY int_rate DESC, qb

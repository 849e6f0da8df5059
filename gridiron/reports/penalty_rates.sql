-- What penalty_rates returns, stated in DuckDB SQL over plays.
SELECT offense, year, count(*) AS plays, count(*) FILTER (WHERE penalty) AS penalties,
       (count(*) FILTER (WHERE penalty)) / count(*) AS penalty_rate
FROM plays
WHERE offense IS NOT NULL AND offense <> ''
GROUP BY offense, year
ORDER BY year, penalty_rate DESC, offense

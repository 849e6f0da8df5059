-- What two_minute_passing returns, stated in DuckDB SQL over plays.
SELECT qb, count(*) AS attempts,
       count(*) FILTER (WHERE playtype = 'PASS' AND NOT incomplete) AS completions,
       count(*) FILTER (WHERE playtype = 'INTERCEPTION') AS interceptions,
       (count(*) FILTER (WHERE playtype = 'PASS' AND NOT incomplete)) / count(*) AS comp_rate
FROM plays
WHERE playtype IN ('PASS', 'INTERCEPTION') AND qb IS NOT NULL AND qb <> ''
  AND ((quarter = 2 AND gameminutes BETWEEN 30 AND 31) OR (quarter = 4 AND gameminutes BETWEEN 0 AND 1))
GROUP BY qb
HAVING count(*) >= 10
ORDER BY comp_rate DESC, qb

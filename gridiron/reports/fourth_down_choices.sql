-- What fourth_down_choices returns, stated in DuckDB SQL over plays.
SELECT yardstogo, count(*) AS plays,
       count(*) FILTER (WHERE playtype = 'PUNT') AS punts,
       count(*) FILTER (WHERE playtype = 'FIELDGOAL') AS field_goals,
       count(*) FILTER (WHERE playtype IN ('RUN', 'PASS', 'INTERCEPTION', 'SACK', 'SCRAMBLE')) AS go_for_it,
       (count(*) FILTER (WHERE playtype IN ('RUN', 'PASS', 'INTERCEPTION', 'SACK', 'SCRAMBLE'))) / count(*) AS go_rate
FROM plays
WHERE down = 4 AND yardstogo BETWEEN 1 AND 10
  AND playtype IN ('PUNT', 'FIELDGOAL', 'RUN', 'PASS', 'INTERCEPTION', 'SACK', 'SCRAMBLE')
GROUP BY yardstogo
ORDER BY yardstogo

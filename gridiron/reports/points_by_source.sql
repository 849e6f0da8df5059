-- What points_by_source returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT t.totalpoints, o.offtdpts, k.kickerpts
FROM (SELECT CAST(sum(hometeamscore + awayteamscore) AS BIGINT) AS totalpoints
      FROM (SELECT DISTINCT game, hometeamscore, awayteamscore FROM plays) g) t
CROSS JOIN (SELECT 6 * count(*) AS offtdpts FROM plays WHERE playtype IN ('RUN', 'PASS', 'SCRAMBLE') AND touchdown) o
CROSS JOIN (SELECT 3 * count(*) FILTER (WHERE playtype = 'FIELDGOAL' AND isgoalgood)
                 + count(*) FILTER (WHERE playtype = 'EXTRAPOINT' AND isgoalgood) AS kickerpts FROM plays) k
WHERE t.totalpoints IS NOT NULL

-- What points_by_season returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT t.year, t.totalpoints, o.offtdpts, o.kickerpts
FROM (SELECT year, CAST(sum(hometeamscore + awayteamscore) AS BIGINT) AS totalpoints
      FROM (SELECT DISTINCT year, game, hometeamscore, awayteamscore FROM plays) g GROUP BY year) t
JOIN (SELECT year,
             6 * count(*) FILTER (WHERE playtype IN ('RUN', 'PASS', 'SCRAMBLE') AND touchdown) AS offtdpts,
             3 * count(*) FILTER (WHERE playtype = 'FIELDGOAL' AND isgoalgood)
               + count(*) FILTER (WHERE playtype = 'EXTRAPOINT' AND isgoalgood) AS kickerpts
      FROM plays GROUP BY year) o ON o.year IS NOT DISTINCT FROM t.year

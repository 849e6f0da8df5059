-- What score_reconciliation returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT game, CAST(max(hometeamscore + awayteamscore) AS BIGINT) AS inferred_total,
       CAST(6 * count(*) FILTER (WHERE playtype IN ('RUN', 'PASS', 'SCRAMBLE') AND touchdown)
          + 3 * count(*) FILTER (WHERE playtype = 'FIELDGOAL' AND isgoalgood)
          + count(*) FILTER (WHERE playtype = 'EXTRAPOINT' AND isgoalgood) AS BIGINT) AS counted_total,
       CAST(max(hometeamscore + awayteamscore)
          - 6 * count(*) FILTER (WHERE playtype IN ('RUN', 'PASS', 'SCRAMBLE') AND touchdown)
          - 3 * count(*) FILTER (WHERE playtype = 'FIELDGOAL' AND isgoalgood)
          - count(*) FILTER (WHERE playtype = 'EXTRAPOINT' AND isgoalgood) AS BIGINT) AS difference
FROM plays GROUP BY game

-- What box_scores returns, stated in DuckDB SQL over single, the plays without copies.
WITH teams AS (
    SELECT DISTINCT game, hometeam AS team, hometeamscore AS points FROM single
    UNION
    SELECT DISTINCT game, awayteam, awayteamscore FROM single WHERE awayteam <> hometeam
),
read AS (
    SELECT *, CASE WHEN regexp_matches(playdesc, 'for (-?[0-9]{1,3} yard|no gain)')
              THEN coalesce(try_cast(regexp_extract(playdesc, 'for ((-?[0-9]{1,3}) yard|no gain)', 2) AS INTEGER), 0) END AS gain
    FROM single
    WHERE strpos(playdesc, 'No Play') = 0
),
third AS (
    SELECT *, down = 3 AND (playtype IN ('PASS', 'SACK', 'SCRAMBLE', 'INTERCEPTION') OR playtype = 'RUN' AND gain IS NOT NULL) AS tried
    FROM read
)
SELECT t.game, t.team, t.points,
       CAST(coalesce(sum(gain) FILTER (WHERE playtype IN ('RUN', 'SCRAMBLE')), 0) AS BIGINT) AS rush_yards,
       CAST(coalesce(sum(gain) FILTER (WHERE playtype = 'PASS' AND NOT incomplete), 0) AS BIGINT) AS pass_yards,
       CAST(coalesce(sum(gain) FILTER (WHERE playtype = 'SACK'), 0) AS BIGINT) AS sack_yards,
       CAST(coalesce(sum(gain) FILTER (WHERE playtype IN ('RUN', 'SCRAMBLE', 'SACK') OR playtype = 'PASS' AND NOT incomplete), 0) AS BIGINT) AS total_yards,
       count(*) FILTER (WHERE playtype = 'INTERCEPTION') AS interceptions,
       count(*) FILTER (WHERE tried) AS third_downs,
       count(*) FILTER (WHERE tried AND playtype <> 'INTERCEPTION' AND NOT incomplete AND (gain >= yardstogo OR touchdown)) AS third_conversions
FROM teams t
LEFT JOIN third p ON p.game = t.game AND p.offense = t.team
GROUP BY t.game, t.team, t.points

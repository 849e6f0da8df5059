-- What expected_points returns, stated in DuckDB SQL over single, the plays without copies.
WITH timed AS (
    SELECT *, CASE WHEN quarter <= 2 THEN 1 WHEN quarter <= 4 THEN 2 ELSE 3 END AS half,
           row_number() OVER (PARTITION BY game ORDER BY quarter, gameminutes DESC, gameseconds DESC, playid) AS pos,
           CASE WHEN playtype IN ('RUN', 'PASS', 'SCRAMBLE') AND touchdown THEN 7
                WHEN playtype = 'FIELDGOAL' AND isgoalgood THEN 3 END AS points
    FROM single
    WHERE quarter IS NOT NULL AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL
),
valued AS (
    SELECT t.down, t.yardline, CASE WHEN s.points IS NULL THEN 0 WHEN s.offense = t.offense THEN s.points ELSE -s.points END AS points
    FROM timed t
    ASOF LEFT JOIN (SELECT * FROM timed WHERE points IS NOT NULL) s
      ON s.game = t.game AND s.half = t.half AND s.pos >= t.pos
    WHERE t.down IS NOT NULL AND t.yardline IS NOT NULL
)
SELECT down, yardline, count(*) AS n_plays, avg(points) AS expected_points
FROM valued
GROUP BY down, yardline

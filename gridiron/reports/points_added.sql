-- What points_added returns, stated in DuckDB SQL over single: each play's value by down and
-- yard line, then the value of the play that follows it in the half.
WITH timed AS (
    SELECT *, CASE WHEN quarter <= 2 THEN 1 WHEN quarter <= 4 THEN 2 ELSE 3 END AS half,
           row_number() OVER (PARTITION BY game ORDER BY quarter, gameminutes DESC, gameseconds DESC, playid) AS pos,
           CASE WHEN playtype IN ('RUN', 'PASS', 'SCRAMBLE') AND touchdown THEN 7
                WHEN playtype = 'FIELDGOAL' AND isgoalgood THEN 3 END AS points
    FROM single
    WHERE quarter IS NOT NULL AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL
),
valued AS (
    SELECT t.*, avg(CASE WHEN s.points IS NULL THEN 0 WHEN s.offense = t.offense THEN s.points ELSE -s.points END)
                OVER (PARTITION BY t.down, t.yardline) AS before
    FROM timed t
    ASOF LEFT JOIN (SELECT * FROM timed WHERE points IS NOT NULL) s
      ON s.game = t.game AND s.half = t.half AND s.pos >= t.pos
    WHERE t.down IS NOT NULL AND t.yardline IS NOT NULL
),
changed AS (
    SELECT v.playid, v.offense, v.year, v.before,
           CAST(coalesce(v.points, CASE WHEN n.offense = v.offense THEN n.before ELSE -n.before END, 0) AS DOUBLE) AS after
    FROM valued v ASOF LEFT JOIN valued n ON n.game = v.game AND n.half = v.half AND n.pos > v.pos
)
SELECT *, after - before AS added FROM changed

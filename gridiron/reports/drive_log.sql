-- What drive_log returns, stated in DuckDB SQL over single, the plays without copies.
WITH timed AS (
    SELECT *, CASE WHEN quarter <= 2 THEN 1 WHEN quarter <= 4 THEN 2 ELSE 3 END AS half,
           row_number() OVER (PARTITION BY game ORDER BY quarter, gameminutes DESC, gameseconds DESC, playid) AS pos
    FROM single
    WHERE quarter IS NOT NULL AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL
),
downs AS (
    SELECT *, lag(pos) OVER w AS before, lag(offense) OVER w AS last_offense, lag(half) OVER w AS last_half
    FROM timed
    WHERE down IS NOT NULL AND playtype <> 'KICKOFF'
    WINDOW w AS (PARTITION BY game ORDER BY pos)
),
kicked AS (
    SELECT DISTINCT d.game, d.pos
    FROM downs d JOIN timed k ON k.game = d.game AND k.playtype = 'KICKOFF' AND k.pos > d.before AND k.pos < d.pos
),
drives AS (
    SELECT d.*, sum(CASE WHEN before IS NULL OR offense <> last_offense OR half <> last_half OR k.pos IS NOT NULL
                    THEN 1 ELSE 0 END) OVER (PARTITION BY d.game ORDER BY d.pos) AS drive
    FROM downs d LEFT JOIN kicked k ON k.game = d.game AND k.pos = d.pos
),
ends AS (SELECT game, drive, min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS n_plays,
                count(*) FILTER (WHERE touchdown AND playtype IN ('RUN', 'PASS', 'SCRAMBLE')) AS scores
         FROM drives GROUP BY game, drive)
SELECT e.game, CAST(e.drive AS INTEGER) AS drive, f.offense, f.quarter, f.yardline, e.n_plays,
       CAST(f.gameminutes * 60 + f.gameseconds - l.gameminutes * 60 - l.gameseconds AS BIGINT) AS seconds,
       CASE WHEN e.scores > 0 THEN 'TOUCHDOWN'
            WHEN l.playtype = 'FIELDGOAL' AND l.isgoalgood THEN 'FIELDGOAL'
            WHEN l.playtype = 'FIELDGOAL' THEN 'MISSED'
            WHEN l.playtype IN ('PUNT', 'INTERCEPTION') THEN l.playtype
            ELSE 'OTHER' END AS result
FROM ends e
JOIN timed f ON f.game = e.game AND f.pos = e.first_pos
JOIN timed l ON l.game = e.game AND l.pos = e.last_pos

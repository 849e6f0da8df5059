-- The 31-column plays table from the parsed lines (a relation named lines):
-- ids numbered per file prefix, the last play of each game by true game
-- time, and its inferred result copied to every play of the game.
WITH kept AS (
    SELECT *, split_part(file_name, '_', 1) AS prefix
    FROM lines
    WHERE kept
),
numbered AS (
    SELECT *,
           printf('%s_%08d', prefix,
                  row_number() OVER (PARTITION BY prefix ORDER BY file_name, line_no) - 1) AS playid
    FROM kept
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY game
                              ORDER BY quarter DESC, gameminutes ASC, gameseconds ASC, playid DESC) AS pos
    FROM numbered
    WHERE quarter IN (4, 5) AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL
      AND offensescore IS NOT NULL AND defensescore IS NOT NULL
),
last_plays AS (
    SELECT game, playid, quarter, gameminutes, gameseconds, offense, defense, hometeam,
           offensescore, defensescore, playdesc
    FROM ranked
    WHERE pos = 1
),
results AS (
    SELECT game,
           CASE WHEN offensescore >= defensescore THEN offense ELSE defense END AS winner,
           CAST(CASE WHEN offense = hometeam
                THEN offensescore + CASE WHEN offensescore = defensescore
                     THEN CASE WHEN strpos(upper(playdesc), 'TOUCHDOWN') > 0 THEN 7 ELSE 3 END ELSE 0 END
                ELSE defensescore END AS INTEGER) AS hometeamscore,
           CAST(CASE WHEN offense = hometeam THEN defensescore
                ELSE offensescore + CASE WHEN offensescore = defensescore
                     THEN CASE WHEN strpos(upper(playdesc), 'TOUCHDOWN') > 0 THEN 7 ELSE 3 END ELSE 0 END
                END AS INTEGER) AS awayteamscore
    FROM last_plays
)
SELECT n.game, n.quarter, n.gameminutes, n.gameseconds, n.offense, n.defense, n.down,
       n.yardstogo, n.yardline, n.playdesc, n.offensescore, n.defensescore, n.year, n.qb,
       n.offensiveplayer, n.defensiveplayer1, n.defensiveplayer2, n.penalty, n.fumble,
       n.incomplete, n.isgoalgood, n.playtype, n.hometeam, n.awayteam, n.dateplayed, n.playid,
       n.touchdown, n.kickdistance, r.winner, r.hometeamscore, r.awayteamscore,
       n.file_name, n.line_no, n.file_time, n.offense_raw
FROM numbered n
JOIN results r ON r.game = n.game

-- What winning_kicks returns, stated in DuckDB SQL over single: kicks after which no play finds
-- their team level or behind; of two in one game, the later.
WITH timed AS (
    SELECT *, row_number() OVER (PARTITION BY game ORDER BY quarter, gameminutes DESC, gameseconds DESC, playid) AS pos
    FROM single
    WHERE quarter IS NOT NULL AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL
      AND offensescore IS NOT NULL AND defensescore IS NOT NULL
),
kicks AS (
    SELECT * FROM timed k
    WHERE playtype = 'FIELDGOAL' AND isgoalgood AND offensescore - defensescore BETWEEN -2 AND 0
      AND NOT EXISTS (SELECT 1 FROM timed p WHERE p.game = k.game AND p.pos > k.pos
                      AND CASE WHEN p.offense = k.offense THEN p.offensescore <= p.defensescore ELSE p.defensescore <= p.offensescore END)
)
SELECT game, playid, offense AS team, qb, year, quarter, CAST(gameminutes * 60 + gameseconds AS INTEGER) AS seconds_left,
       offensescore - defensescore AS margin, kickdistance
FROM kicks
QUALIFY row_number() OVER (PARTITION BY game ORDER BY pos DESC) = 1

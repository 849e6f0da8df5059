-- What result_history returns, stated in DuckDB SQL over plays: the last play is chosen
-- anew for every delivery of a game, from all lines that had arrived by then.
WITH deliveries AS (SELECT DISTINCT game, file_time FROM plays),
late AS (
    SELECT * FROM plays
    WHERE quarter IN (4, 5) AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL
      AND offensescore IS NOT NULL AND defensescore IS NOT NULL
),
known AS (
    SELECT p.* EXCLUDE (file_time), d.file_time,
           row_number() OVER (PARTITION BY d.game, d.file_time
                              ORDER BY p.quarter DESC, p.gameminutes, p.gameseconds, p.playid DESC) AS pos
    FROM deliveries d JOIN late p ON p.game = d.game AND p.file_time <= d.file_time
),
final AS (
    SELECT game, file_time, offense = hometeam AS home_ball, offensescore AS own, defensescore AS other,
           CASE WHEN offensescore >= defensescore THEN offense ELSE defense END AS winner,
           CASE WHEN offensescore <> defensescore THEN 0 WHEN upper(playdesc) LIKE '%TOUCHDOWN%' THEN 7 ELSE 3 END AS bonus
    FROM known WHERE pos = 1
),
results AS (
    SELECT game, file_time, winner, CAST(CASE WHEN home_ball THEN own + bonus ELSE other END AS INTEGER) AS hometeamscore,
           CAST(CASE WHEN home_ball THEN other ELSE own + bonus END AS INTEGER) AS awayteamscore
    FROM final
),
changes AS (
    SELECT * FROM results
    WINDOW w AS (PARTITION BY game ORDER BY file_time)
    QUALIFY row_number() OVER w = 1 OR (winner, hometeamscore, awayteamscore)
            IS DISTINCT FROM (lag(winner) OVER w, lag(hometeamscore) OVER w, lag(awayteamscore) OVER w)
)
SELECT game, file_time AS valid_from, lead(file_time) OVER (PARTITION BY game ORDER BY file_time) AS valid_to,
       winner, hometeamscore, awayteamscore
FROM changes

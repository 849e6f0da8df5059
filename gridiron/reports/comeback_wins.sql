-- What comeback_wins returns, stated in DuckDB SQL over plays.
WITH firsts AS (
    SELECT game, offense, defense, hometeam, awayteam, offensescore, defensescore,
           row_number() OVER (PARTITION BY game ORDER BY gameminutes DESC, coalesce(gameseconds, 0) DESC, playid) AS pos
    FROM plays
    WHERE quarter = 4 AND gameminutes IS NOT NULL AND offensescore IS NOT NULL AND defensescore IS NOT NULL
),
games AS (SELECT game, max(winner) AS winner, max(year) AS season FROM plays GROUP BY game),
scores AS (
    SELECT f.game, g.season, g.winner, f.hometeam, f.awayteam,
           CASE WHEN f.offense = f.hometeam THEN f.offensescore ELSE f.defensescore END AS home_score,
           CASE WHEN f.offense = f.hometeam THEN f.defensescore ELSE f.offensescore END AS away_score
    FROM firsts f JOIN games g ON g.game = f.game WHERE f.pos = 1
)
SELECT game, season, winner AS trailing_team,
       CAST(abs(home_score - away_score) AS BIGINT) AS deficit, winner
FROM scores
WHERE (home_score < away_score AND winner = hometeam) OR (away_score < home_score AND winner = awayteam)

-- What last_play_per_game returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT game, playid, quarter, gameminutes, gameseconds, offense, defense, hometeam, offensescore, defensescore, playdesc
FROM (SELECT *, row_number() OVER (PARTITION BY game ORDER BY quarter DESC, gameminutes, gameseconds, playid DESC) AS pos
      FROM plays WHERE quarter IN (4, 5) AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL
        AND offensescore IS NOT NULL AND defensescore IS NOT NULL) r
WHERE pos = 1

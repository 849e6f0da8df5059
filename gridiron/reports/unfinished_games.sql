-- What unfinished_games returns, stated in DuckDB SQL over the parsed lines and plays.
SELECT game, count(*) AS n_lines, max(quarter) AS max_quarter
FROM lines WHERE kept GROUP BY game
HAVING count(*) FILTER (WHERE quarter IN (4, 5) AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL
                        AND offensescore IS NOT NULL AND defensescore IS NOT NULL) = 0

-- What pressure_fg_by_second returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT gameseconds, count(*) AS made, isgoalgood AS total FROM fgs
WHERE offensescore - defensescore BETWEEN -3 AND -1 AND quarter = 4 AND gameminutes = 0
GROUP BY gameseconds, isgoalgood

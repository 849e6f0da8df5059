-- What clutch_fg_by_minute returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT gameminutes, count(*) AS made, isgoalgood AS total FROM fgs
WHERE offensescore - defensescore BETWEEN -3 AND -1 AND quarter = 4 AND gameminutes BETWEEN 0 AND 4
GROUP BY gameminutes, isgoalgood

-- What late_kick_outcomes returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT count(isgoalgood) AS num, isgoalgood FROM fgs WHERE quarter = 4 AND gameminutes <= 1 GROUP BY isgoalgood

-- What best_pressure_kickers returns, stated in DuckDB SQL over plays, fgs and salaries.
WITH k AS (SELECT * FROM fgs WHERE offensescore - defensescore BETWEEN -3 AND -1 AND quarter = 4
           AND gameminutes = 0 AND qb IS NOT NULL)
SELECT a.qb, a.n AS att, m.n AS made, m.n / a.n AS perc
FROM (SELECT qb, count(*) AS n FROM k GROUP BY qb) a
JOIN (SELECT qb, count(*) AS n FROM k WHERE isgoalgood GROUP BY qb) m ON m.qb = a.qb
WHERE m.n / a.n >= 0.75 AND a.n >= 3
ORDER BY perc DESC, att DESC

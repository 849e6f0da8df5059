-- What kicker_pressure_splits returns, stated in DuckDB SQL over fgs.
WITH k AS (SELECT * FROM fgs WHERE qb IS NOT NULL AND qb <> ''),
allk AS (SELECT qb, count(*) AS att, count(*) FILTER (WHERE isgoalgood) AS made FROM k GROUP BY qb),
pk AS (SELECT qb, count(*) AS pressure_att, count(*) FILTER (WHERE isgoalgood) AS pressure_made
       FROM k WHERE offensescore - defensescore BETWEEN -3 AND -1 AND quarter = 4 AND gameminutes = 0
       GROUP BY qb)
SELECT a.qb, a.att, a.made, a.made / a.att AS perc, p.pressure_att, p.pressure_made,
       p.pressure_made / p.pressure_att AS pressure_perc,
       p.pressure_made / p.pressure_att - a.made / a.att AS perc_diff
FROM allk a JOIN pk p ON p.qb = a.qb
WHERE a.att >= 10
ORDER BY perc_diff DESC, qb

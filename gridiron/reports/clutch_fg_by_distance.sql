-- What clutch_fg_by_distance returns, stated in DuckDB SQL over plays, fgs and salaries.
WITH k AS (SELECT * FROM fgs WHERE offensescore - defensescore BETWEEN -3 AND -1
           AND TRY_CAST(kickdistance AS INTEGER) >= 35 AND quarter IS NOT NULL)
SELECT a.n AS attmp, m.n AS nummade, m.n / a.n AS fgperc, a.quarter, a.kickdistance
FROM (SELECT quarter, kickdistance, count(*) AS n FROM k GROUP BY quarter, kickdistance) a
JOIN (SELECT quarter, kickdistance, count(*) AS n FROM k WHERE isgoalgood GROUP BY quarter, kickdistance) m
  ON m.quarter = a.quarter AND m.kickdistance = a.kickdistance

-- What fg_situation_board returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT 'all' AS situation, quarter, attmp, nummade, fgperc FROM (
SELECT a.n AS attmp, m.n AS nummade, m.n / a.n AS fgperc, a.quarter
FROM (SELECT quarter, count(*) AS n FROM fgs WHERE quarter IS NOT NULL GROUP BY quarter) a
JOIN (SELECT quarter, count(*) AS n FROM fgs WHERE isgoalgood GROUP BY quarter) m ON m.quarter = a.quarter
) AS all_rows UNION ALL SELECT 'losing' AS situation, quarter, attmp, nummade, fgperc FROM (
SELECT a.n AS attmp, m.n AS nummade, m.n / a.n AS fgperc, a.quarter
FROM (SELECT quarter, count(*) AS n FROM fgs WHERE quarter IS NOT NULL AND offensescore < defensescore GROUP BY quarter) a
JOIN (SELECT quarter, count(*) AS n FROM fgs WHERE isgoalgood AND offensescore < defensescore GROUP BY quarter) m ON m.quarter = a.quarter
) AS losing_rows UNION ALL SELECT 'winning' AS situation, quarter, attmp, nummade, fgperc FROM (
SELECT a.n AS attmp, m.n AS nummade, m.n / a.n AS fgperc, a.quarter
FROM (SELECT quarter, count(*) AS n FROM fgs WHERE quarter IS NOT NULL AND offensescore > defensescore GROUP BY quarter) a
JOIN (SELECT quarter, count(*) AS n FROM fgs WHERE isgoalgood AND offensescore > defensescore GROUP BY quarter) m ON m.quarter = a.quarter
) AS winning_rows UNION ALL SELECT 'tied' AS situation, quarter, attmp, nummade, fgperc FROM (
SELECT a.n AS attmp, m.n AS nummade, m.n / a.n AS fgperc, a.quarter
FROM (SELECT quarter, count(*) AS n FROM fgs WHERE quarter IS NOT NULL AND offensescore = defensescore GROUP BY quarter) a
JOIN (SELECT quarter, count(*) AS n FROM fgs WHERE isgoalgood AND offensescore = defensescore GROUP BY quarter) m ON m.quarter = a.quarter
) AS tied_rows UNION ALL SELECT 'clutch' AS situation, quarter, attmp, nummade, fgperc FROM (
SELECT a.n AS attmp, m.n AS nummade, m.n / a.n AS fgperc, a.quarter
FROM (SELECT quarter, count(*) AS n FROM fgs WHERE quarter IS NOT NULL AND offensescore - defensescore BETWEEN -3 AND -1 GROUP BY quarter) a
JOIN (SELECT quarter, count(*) AS n FROM fgs WHERE isgoalgood AND offensescore - defensescore BETWEEN -3 AND -1 GROUP BY quarter) m ON m.quarter = a.quarter
) AS clutch_rows

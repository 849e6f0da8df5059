-- What fg_by_quarter returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT a.n AS attmp, m.n AS nummade, m.n / a.n AS fgperc, a.quarter
FROM (SELECT quarter, count(*) AS n FROM fgs WHERE quarter IS NOT NULL GROUP BY quarter) a
JOIN (SELECT quarter, count(*) AS n FROM fgs WHERE isgoalgood GROUP BY quarter) m ON m.quarter = a.quarter

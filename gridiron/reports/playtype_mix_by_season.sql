-- What playtype_mix_by_season returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT p.year, p.playtype, p.n, p.n / t.n AS share
FROM (SELECT year, playtype, count(*) AS n FROM plays GROUP BY year, playtype) p
JOIN (SELECT year, count(*) AS n FROM plays GROUP BY year) t ON t.year IS NOT DISTINCT FROM p.year

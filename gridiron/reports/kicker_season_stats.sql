-- What kicker_season_stats returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT qb, year, count(*) AS attempts, count(*) FILTER (WHERE isgoalgood) AS made,
       (count(*) FILTER (WHERE isgoalgood)) / count(*) AS pct,
       max(CASE WHEN isgoalgood THEN TRY_CAST(kickdistance AS INTEGER) END) AS longest
FROM fgs GROUP BY qb, year

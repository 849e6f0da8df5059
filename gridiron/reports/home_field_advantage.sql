-- What home_field_advantage returns, stated in DuckDB SQL over plays.
WITH g AS (SELECT game, any_value(hometeam) AS hometeam, any_value(winner) AS winner,
       any_value(hometeamscore) AS hometeamscore, any_value(awayteamscore) AS awayteamscore,
       max(year) AS season
FROM plays GROUP BY game)
SELECT season, count(*) AS games, count(*) FILTER (WHERE winner = hometeam) AS home_wins,
       (count(*) FILTER (WHERE winner = hometeam)) / count(*) AS home_win_rate,
       avg(CAST(hometeamscore AS DOUBLE) - CAST(awayteamscore AS DOUBLE)) AS avg_home_margin
FROM g GROUP BY season

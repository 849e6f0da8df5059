-- What game_summaries returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT game, dateplayed, hometeam, awayteam, winner, hometeamscore, awayteamscore, n_plays, coalesce(overtime, false) AS overtime, season FROM (SELECT game, any_value(dateplayed) AS dateplayed, any_value(hometeam) AS hometeam,
       any_value(awayteam) AS awayteam, any_value(winner) AS winner,
       any_value(hometeamscore) AS hometeamscore, any_value(awayteamscore) AS awayteamscore,
       count(*) AS n_plays, bool_or(quarter = 5) AS overtime, max(year) AS season
FROM plays GROUP BY game) AS g

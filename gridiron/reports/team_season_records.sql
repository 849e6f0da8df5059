-- What team_season_records returns, stated in DuckDB SQL over plays, fgs and salaries.
WITH g AS (SELECT game, any_value(dateplayed) AS dateplayed, any_value(hometeam) AS hometeam,
       any_value(awayteam) AS awayteam, any_value(winner) AS winner,
       any_value(hometeamscore) AS hometeamscore, any_value(awayteamscore) AS awayteamscore,
       count(*) AS n_plays, bool_or(quarter = 5) AS overtime, max(year) AS season
FROM plays GROUP BY game),
sides AS (SELECT hometeam AS team, season, winner, hometeamscore AS pf, awayteamscore AS pa FROM g
          UNION ALL
          SELECT awayteam AS team, season, winner, awayteamscore AS pf, hometeamscore AS pa FROM g)
SELECT team, season, count(*) AS games, count(*) FILTER (WHERE winner = team) AS wins,
       count(*) - count(*) FILTER (WHERE winner = team) AS losses,
       CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against
FROM sides GROUP BY team, season

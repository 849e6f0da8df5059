-- What attach_results returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT game, quarter, gameminutes, gameseconds, offense, defense, down, yardstogo, yardline, playdesc, offensescore, defensescore, year, qb, offensiveplayer, defensiveplayer1, defensiveplayer2, penalty, fumble, incomplete, isgoalgood, playtype, hometeam, awayteam, dateplayed, playid, touchdown, kickdistance, winner, hometeamscore, awayteamscore FROM plays

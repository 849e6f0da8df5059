-- What distinct_plays returns: plays that are equal in all columns but playid, once.
SELECT game, quarter, gameminutes, gameseconds, offense, defense, down, yardstogo, yardline, playdesc,
       offensescore, defensescore, year, qb, offensiveplayer, defensiveplayer1, defensiveplayer2,
       penalty, fumble, incomplete, isgoalgood, playtype, hometeam, awayteam, dateplayed,
       min(playid) AS playid, touchdown, kickdistance, winner, hometeamscore, awayteamscore,
       count(*) AS copies
FROM plays
GROUP BY ALL

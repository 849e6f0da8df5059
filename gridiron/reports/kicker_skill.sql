-- What kicker_skill returns, stated in DuckDB SQL over plays without copies.  The chance of a distance is the
-- lowest, over all shorter starts, of the best mean rate up to any longer end.
WITH kicks AS (SELECT qb, offense AS team, TRY_CAST(kickdistance AS INTEGER) AS d, coalesce(isgoalgood, false)::INT AS good
               FROM single WHERE playtype = 'FIELDGOAL' AND TRY_CAST(kickdistance AS INTEGER) IS NOT NULL),
per AS (SELECT d, count(*) AS n, sum(good) AS made FROM kicks GROUP BY d),
spans AS (SELECT a.d AS a, b.d AS b, sum(x.made) / sum(x.n) AS rate
          FROM per a JOIN per b ON b.d >= a.d JOIN per x ON x.d BETWEEN a.d AND b.d GROUP BY a.d, b.d),
chances AS (SELECT d, min(best) AS chance
            FROM (SELECT d, a, max(rate) AS best FROM per JOIN spans ON a <= d AND b >= d GROUP BY d, a) AS by_start GROUP BY d)
SELECT qb, team, count(*) AS kicks, sum(good)::BIGINT AS made, sum(chance) AS expected, sum(good) / nullif(sum(chance), 0) AS ratio
FROM kicks JOIN chances USING (d) WHERE qb <> '' GROUP BY qb, team

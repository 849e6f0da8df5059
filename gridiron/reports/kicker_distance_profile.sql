-- What kicker_distance_profile returns, stated in DuckDB SQL over fgs.
WITH k AS (SELECT qb, isgoalgood, TRY_CAST(kickdistance AS INTEGER) AS d FROM fgs
           WHERE qb IS NOT NULL AND qb <> ''),
b AS (SELECT qb, isgoalgood,
             CASE WHEN d <= 20 THEN 'kick20' WHEN d <= 30 THEN 'kick30' WHEN d <= 40 THEN 'kick40'
                  WHEN d <= 45 THEN 'kick45' WHEN d <= 50 THEN 'kick50' WHEN d <= 55 THEN 'kick55'
                  WHEN d <= 60 THEN 'kick60' WHEN d > 60 THEN 'kickp' END AS band
      FROM k WHERE d IS NOT NULL),
busy AS (SELECT qb FROM b GROUP BY qb HAVING count(*) >= 10)
SELECT qb, band, count(*) AS attempts, count(*) FILTER (WHERE isgoalgood) AS made,
       (count(*) FILTER (WHERE isgoalgood)) / count(*) AS rate
FROM b WHERE qb IN (SELECT qb FROM busy)
GROUP BY qb, band
ORDER BY qb, band

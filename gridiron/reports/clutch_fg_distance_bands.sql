-- What clutch_fg_distance_bands returns, stated in DuckDB SQL over plays, fgs and salaries.
SELECT 'kick20' AS band, count(*) AS made, isgoalgood FROM fgs WHERE TRY_CAST(kickdistance AS INTEGER) <= 20 AND offensescore - defensescore BETWEEN -3 AND -1 GROUP BY isgoalgood
UNION ALL
SELECT 'kick30' AS band, count(*) AS made, isgoalgood FROM fgs WHERE TRY_CAST(kickdistance AS INTEGER) >= 21 AND TRY_CAST(kickdistance AS INTEGER) <= 30 AND offensescore - defensescore BETWEEN -3 AND -1 GROUP BY isgoalgood
UNION ALL
SELECT 'kick40' AS band, count(*) AS made, isgoalgood FROM fgs WHERE TRY_CAST(kickdistance AS INTEGER) >= 31 AND TRY_CAST(kickdistance AS INTEGER) <= 40 AND offensescore - defensescore BETWEEN -3 AND -1 GROUP BY isgoalgood
UNION ALL
SELECT 'kick45' AS band, count(*) AS made, isgoalgood FROM fgs WHERE TRY_CAST(kickdistance AS INTEGER) >= 41 AND TRY_CAST(kickdistance AS INTEGER) <= 45 AND offensescore - defensescore BETWEEN -3 AND -1 GROUP BY isgoalgood
UNION ALL
SELECT 'kick50' AS band, count(*) AS made, isgoalgood FROM fgs WHERE TRY_CAST(kickdistance AS INTEGER) >= 46 AND TRY_CAST(kickdistance AS INTEGER) <= 50 AND offensescore - defensescore BETWEEN -3 AND -1 GROUP BY isgoalgood
UNION ALL
SELECT 'kick55' AS band, count(*) AS made, isgoalgood FROM fgs WHERE TRY_CAST(kickdistance AS INTEGER) >= 51 AND TRY_CAST(kickdistance AS INTEGER) <= 55 AND offensescore - defensescore BETWEEN -3 AND -1 GROUP BY isgoalgood
UNION ALL
SELECT 'kick60' AS band, count(*) AS made, isgoalgood FROM fgs WHERE TRY_CAST(kickdistance AS INTEGER) >= 56 AND TRY_CAST(kickdistance AS INTEGER) <= 60 AND offensescore - defensescore BETWEEN -3 AND -1 GROUP BY isgoalgood
UNION ALL
SELECT 'kickp' AS band, count(*) AS made, isgoalgood FROM fgs WHERE TRY_CAST(kickdistance AS INTEGER) >= 61 AND offensescore - defensescore BETWEEN -3 AND -1 GROUP BY isgoalgood

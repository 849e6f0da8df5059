-- What file_inventory returns, stated in DuckDB SQL over the parsed lines and plays.
SELECT l.file_name, max(l.file_time) AS file_time, count(*) AS lines,
       count(*) FILTER (WHERE l.kept) AS kept, count(*) FILTER (WHERE NOT l.kept) AS rejected,
       count(DISTINCT CASE WHEN l.kept THEN l.game END) AS games,
       count(*) FILTER (WHERE l.kept AND g.game IS NOT NULL) AS in_plays
FROM lines l LEFT JOIN (SELECT DISTINCT game FROM plays) g ON g.game = l.game
GROUP BY l.file_name

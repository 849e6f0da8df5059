-- What player_stints returns, stated in DuckDB SQL over plays without copies and clean salaries.
WITH named AS (SELECT qb AS name, offense AS team, year, playid FROM single UNION
               SELECT offensiveplayer, offense, year, playid FROM single),
seen AS (SELECT DISTINCT name, team, year FROM (SELECT name, team, year FROM named UNION ALL SELECT name, team, year FROM clean)
         WHERE name <> '' AND team <> '' AND year IS NOT NULL),
starts AS (SELECT * FROM seen s WHERE NOT EXISTS (FROM seen p WHERE p.name = s.name AND p.team = s.team AND p.year = s.year - 1)),
stints AS (SELECT name, team, year AS first_year,
                  (SELECT min(e.year) FROM seen e WHERE e.name = s.name AND e.team = s.team AND e.year >= s.year
                   AND NOT EXISTS (FROM seen n WHERE n.name = e.name AND n.team = e.team AND n.year = e.year + 1)) AS last_year
           FROM starts s)
SELECT name, team, first_year, last_year,
       (SELECT count(*) FROM named n WHERE n.name = t.name AND n.team = t.team AND n.year BETWEEN first_year AND last_year) AS plays,
       (SELECT sum(salary::DOUBLE) FROM clean c WHERE c.name = t.name AND c.team = t.team AND c.year BETWEEN first_year AND last_year) AS pay,
       EXISTS (FROM seen o WHERE o.name = t.name AND o.team <> t.team AND o.year BETWEEN first_year AND last_year) AS shared
FROM stints t

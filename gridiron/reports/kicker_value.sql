-- What kicker_value returns, stated in DuckDB SQL over single and salaries.
WITH kickers AS (
    SELECT qb, offense AS team, year, count(*) AS attempts, count(*) FILTER (WHERE isgoalgood) AS made
    FROM single WHERE playtype = 'FIELDGOAL' AND qb <> '' GROUP BY ALL
),
extra AS (
    SELECT qb, offense AS team, year, count(*) AS points
    FROM single WHERE playtype = 'EXTRAPOINT' AND isgoalgood GROUP BY ALL
),
paid AS (
    SELECT name, team, year, sum(CAST(salary AS DOUBLE)) AS pay
    FROM (SELECT DISTINCT * FROM salaries WHERE upper(trim(pos, ' ')) = 'K') s
    WHERE year IS NOT NULL GROUP BY ALL
)
SELECT k.qb, k.team, k.year, k.attempts, k.made, 3 * k.made + coalesce(e.points, 0) AS points, p.pay,
       p.pay / nullif(3 * k.made + coalesce(e.points, 0), 0) AS pay_per_point
FROM kickers k
LEFT JOIN extra e ON e.qb = k.qb AND e.team = k.team AND e.year IS NOT DISTINCT FROM k.year
LEFT JOIN paid p ON p.name = k.qb AND p.team = k.team AND p.year = k.year

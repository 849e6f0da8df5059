-- What clean_salaries returns, stated in DuckDB SQL over the raw salary lines.
SELECT file_name, line_no, name, pos, team, salary, year, copies
FROM (SELECT *, count(*) OVER same AS copies, row_number() OVER (same ORDER BY file_name, line_no) AS nth
      FROM (SELECT file_name, line_no, trim(f[1], ' ') AS name, upper(trim(f[2], ' ')) AS pos, trim(f[3], ' ') AS team,
                   TRY_CAST(nullif(nullif(amount, ''), 'N/A') AS FLOAT) AS salary, TRY_CAST(trim(last, ' ') AS INTEGER) AS year, amount
            FROM (SELECT *, regexp_replace(trim(CASE WHEN cut THEN trim(f[4], ' ') || trim(f[5], ' ') ELSE f[4] END, ' '), '\A\$', '') AS amount,
                         CASE WHEN cut THEN f[6] ELSE f[5] END AS last
                  FROM (SELECT *, len(f) = 6 AND starts_with(trim(f[4], ' '), '$') AS cut
                        FROM (SELECT *, string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM salary_lines) AS split) AS whole
                  WHERE cut OR len(f) = 5) AS mended
            WHERE regexp_matches(trim(last, ' '), '\A[+-]?[0-9]+\z')
              AND (amount IN ('', 'N/A') OR regexp_matches(amount, '\A[0-9]+(\.[0-9]+)?\z'))) AS typed
      WHERE year IS NOT NULL AND pos IN ('QB', 'RB', 'WR', 'TE', 'K', 'P', 'LS', 'LB', 'CB', 'S', 'DE', 'DT', 'OL')
      WINDOW same AS (PARTITION BY name, pos, team, salary, year)) AS numbered
WHERE nth = 1

-- Typed salary rows from the raw salary lines, with DuckDB functions.
SELECT f[1] AS name, f[2] AS pos, f[3] AS team,
       CASE WHEN regexp_matches(f[4], '\A[0-9]+(\.[0-9]+)?\z') THEN TRY_CAST(f[4] AS FLOAT) END AS salary,
       CASE WHEN regexp_matches(f[5], '\A[+-]?[0-9]+\z') THEN TRY_CAST(f[5] AS INTEGER) END AS year,
       file_name, line_no, value, len(f) AS n_fields
FROM (SELECT *, string_split(value, ',') AS f FROM salary_lines) AS s

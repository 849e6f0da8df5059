-- What repair_shifted_lines returns, stated in DuckDB SQL over lines, the parsed lines: the
-- description is cut out by pattern, mended, and put back.
WITH broken AS (
    SELECT file_name, line_no, value, layout,
           CASE WHEN layout = 'A' THEN '^((?:[^,]*,){9})(.*)((?:,[^,]*){3})$' ELSE '^((?:[^,]*,){11})(.*)((?:,[^,]*){6})$' END AS shape
    FROM lines
    WHERE reason = 'bad_width'
),
parts AS (
    SELECT *, regexp_extract(value, shape, 1, 's') AS head, regexp_extract(value, shape, 2, 's') AS description,
           regexp_extract(value, shape, 3, 's') AS tail
    FROM broken
    WHERE regexp_matches(value, shape, 's')
),
mended AS (
    SELECT file_name, line_no, head || replace(replace(description, ',', ' '), chr(9), ' ') || tail AS repaired,
           string_split(head || 'x' || tail, ',') AS rest, layout, replace(replace(description, ',', ' '), chr(9), ' ') AS description
    FROM parts
)
SELECT file_name, line_no, repaired
FROM mended
WHERE length(description) > 7
  AND strpos(CASE WHEN layout = 'A' THEN repaired
             ELSE array_to_string(rest[1:9] || [description] || rest[16:18], ',') END, chr(9)) = 0
  AND regexp_full_match(rest[CASE WHEN layout = 'A' THEN 11 ELSE 16 END], '[+-]?[0-9]+')
  AND regexp_full_match(rest[CASE WHEN layout = 'A' THEN 12 ELSE 17 END], '[+-]?[0-9]+')

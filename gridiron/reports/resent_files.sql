-- What resent_files returns, stated in DuckDB SQL over the parsed lines and plays.
WITH files AS (
  SELECT file_name, max(file_time) AS file_time, count(*) AS lines,
         string_agg(value, chr(10) ORDER BY line_no) AS content
  FROM play_lines GROUP BY file_name),
ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY file_time, file_name) AS original
  FROM files)
SELECT file_name, original, lines FROM ranked WHERE file_name <> original

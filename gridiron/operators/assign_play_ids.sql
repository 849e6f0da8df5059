-- What assign_play_ids returns, stated in DuckDB SQL over the parsed lines.
SELECT file_name, line_no, printf('%s_%08d', split_part(file_name, '_', 1), row_number() OVER (PARTITION BY split_part(file_name, '_', 1) ORDER BY file_name, line_no) - 1) AS playid FROM lines WHERE kept

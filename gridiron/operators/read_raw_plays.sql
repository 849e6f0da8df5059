-- What read_raw_plays returns, stated in DuckDB SQL over the parsed lines.
SELECT value, file_name, line_no AS seq FROM play_lines

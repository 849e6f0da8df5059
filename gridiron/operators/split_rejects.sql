-- What split_rejects returns, stated in DuckDB SQL over the parsed lines.
SELECT file_name, line_no, kept, reason FROM lines

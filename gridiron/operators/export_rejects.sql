-- What export_rejects returns, stated in DuckDB SQL over the parsed lines.
SELECT file_name, line_no, value, reason FROM lines WHERE NOT kept

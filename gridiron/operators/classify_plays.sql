-- What classify_plays returns, stated in DuckDB SQL over the parsed lines.
SELECT file_name, line_no, rule, playtype FROM lines WHERE layout IS NOT NULL

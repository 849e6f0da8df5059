-- What flag_events returns, stated in DuckDB SQL over the parsed lines.
SELECT file_name, line_no, penalty, fumble, touchdown, incomplete FROM lines WHERE kept

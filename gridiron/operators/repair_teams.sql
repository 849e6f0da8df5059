-- What repair_teams returns, stated in DuckDB SQL over the parsed lines.
SELECT file_name, line_no, offense, defense FROM lines WHERE kept

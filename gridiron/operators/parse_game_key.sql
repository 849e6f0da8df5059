-- What parse_game_key returns, stated in DuckDB SQL over the parsed lines.
SELECT file_name, line_no, found, dateplayed, awayteam, hometeam FROM lines WHERE layout IS NOT NULL

-- What kick_outcomes returns, stated in DuckDB SQL over the parsed lines.
SELECT file_name, line_no, isgoalgood, kickdistance FROM lines WHERE kept

-- What extract_players returns, stated in DuckDB SQL over the parsed lines.
SELECT file_name, line_no, qb, offensiveplayer, defensiveplayer1, defensiveplayer2 FROM lines WHERE kept

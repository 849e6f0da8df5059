-- What normalize_layouts returns, stated in DuckDB SQL over the parsed lines.
SELECT file_name, line_no, layout, CAST(width AS INTEGER) AS width, game, quarter, gameminutes, gameseconds, offense_raw AS offense, defense, down, yardstogo, yardline, playdesc, offensescore, defensescore, year FROM lines

-- What clock_consistency returns, stated in DuckDB SQL over the parsed lines and plays.
SELECT playid, game, quarter, text_clock, field_clock FROM (
  SELECT playid, game, quarter,
         CAST(coalesce(TRY_CAST(nullif(regexp_extract(playdesc, '^\(([0-9]*):([0-9][0-9])\)', 1), '') AS INTEGER), 0) * 60
              + TRY_CAST(regexp_extract(playdesc, '^\(([0-9]*):([0-9][0-9])\)', 2) AS INTEGER) AS INTEGER) AS text_clock,
         CAST(CASE WHEN quarter BETWEEN 1 AND 4 THEN gameminutes * 60 + gameseconds - (4 - quarter) * 900
                   WHEN quarter = 5 THEN (gameminutes + 15) * 60 + gameseconds END AS INTEGER) AS field_clock
  FROM plays WHERE regexp_matches(playdesc, '^\([0-9]*:[0-9][0-9]\)')) c
WHERE field_clock IS NULL OR field_clock <> text_clock

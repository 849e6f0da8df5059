"""Mends lines whose description holds the separator that splits fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .parse import parse_lines

# Fields before the description and after it, in each layout.
AROUND_DESCRIPTION = {"A": (9, 3), "B": (11, 6)}


def _joined(layout: str) -> Column:
    """The line with one description field: the fields around it are counted from both
    ends, and what is left between them is joined by blanks.  NULL if nothing is left."""
    before, after = AROUND_DESCRIPTION[layout]
    fields = F.split(F.col("value"), ",", -1)
    inside = F.size(fields) - before - after
    description = F.translate(F.array_join(F.slice(fields, before + 1, F.greatest(inside, F.lit(0))), " "), "\t", " ")
    parts = F.concat(F.slice(fields, 1, before), F.array(description), F.slice(fields, -after, after))
    return F.when(inside >= 1, F.array_join(parts, ","))


def repair_shifted_lines(lines: DataFrame) -> DataFrame:
    """The mended form of each line that was rejected for its width, as new raw lines:
    ``file_name, line_no, value, file_time``.

    ``lines`` are all parsed lines.  Commas and tabs in the
    description become blanks; nothing else changes.  A line is mended only if it then passes
    every check and both scores are numbers; truncated lines and others stay rejected.
    """
    broken = lines.where("reason = 'bad_width'")
    mended = F.when(F.col("layout") == "A", _joined("A")).otherwise(_joined("B"))
    # Exploding keeps the mended text from being worked out anew for each field it is parsed to.
    value = F.explode(F.array_compact(F.array(mended))).alias("value")
    again = parse_lines(broken.select("file_name", "line_no", value, "file_time"))
    return again.where("kept AND offensescore IS NOT NULL AND defensescore IS NOT NULL").select("file_name", "line_no", "value", "file_time")

"""Raw play-log lines: from a folder of text files or from a lines table.

Both give one row per line with ``file_name``, ``line_no`` (1, 2, ... within
each file, in file order), ``value`` (the exact text, a trailing carriage
return included) and ``file_time`` (the file's modification time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbering import dense_number

RAW_COLUMNS = ["file_name", "line_no", "value", "file_time"]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``, empty lines included.

    Lines are split on '\\n' only, so a '\\r' before it stays in ``value``.
    No header, quote or trimming handling.  Line numbers are exact: each file
    split is numbered on its own and offset by the lines of earlier splits,
    so a large file is never numbered in one task.
    """
    df = (
        spark.read.option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .text(path)
        .select(
            F.col("value"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("file_time"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_read_order"),
        )
    )
    # _read_order grows within a split, and splits of a file start at
    # increasing byte offsets, so (_block, _read_order) is line order.
    df = dense_number(df, ["file_name"], ["_block"], "_read_order", "_idx", chunk_bits=62)
    return df.select(
        "file_name", (F.col("_idx") + 1).alias("line_no"), "value", "file_time"
    )


def lines_from_table(table: DataFrame) -> DataFrame:
    """Raw lines from a table with ``file_name``, ``line_no``, ``value`` and,
    optionally, ``file_time``."""
    if "file_time" not in table.columns:
        table = table.withColumn("file_time", F.lit(None).cast("timestamp"))
    return table.select(*RAW_COLUMNS)


def read_raw_plays(lines: DataFrame) -> DataFrame:
    """``value, file_name, seq``: one row per raw line, ``seq`` ordering the
    lines within a file (it equals the line number)."""
    return lines.select("value", "file_name", F.col("line_no").cast("long").alias("seq"))

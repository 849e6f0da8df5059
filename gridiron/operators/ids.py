"""Play ids: the file prefix and a running number within the prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# log2 of the line numbers in one chunk of a file.  Chunks are what tasks share out, so a
# large file is parsed by many tasks.
CHUNK_BITS = 14
# So many raw lines, some 80 MB, are sorted in memory by one task.
LINES_PER_TASK = 250_000
# Columns of lines that are read chunk by chunk.
CHUNK, NTH = "_chunk", "_nth"


def file_prefix(file_name_col: str = "file_name"):
    """The file name up to its first '_', or the whole name without one."""
    return F.substring_index(F.col(file_name_col), "_", 1)


def assign_play_ids(kept: DataFrame) -> DataFrame:
    """Adds ``playid`` to kept lines: ``prefix_NNNNNNNN``.

    Within a prefix the kept lines are numbered 0, 1, 2 ... in order of
    ``file_name`` then ``line_no``, across all files with that prefix, and
    the number is padded with zeros to 8 digits (more when needed).  Lines are shuffled and
    sorted once, in chunks.
    """
    chunked = kept.withColumns({"kept": F.lit(True), CHUNK: F.shiftright("line_no", CHUNK_BITS)})
    return play_ids_of_chunks(count_in_chunks(chunked)).select(*kept.columns, "playid")


def in_chunks(raw: DataFrame) -> DataFrame:
    """Raw lines dealt by file and ``_chunk``, each chunk in line order.

    This is the only shuffle that numbering needs, and at this point a line is no more than
    its text.
    """
    spark = raw.sparkSession
    chunked = raw.withColumn(CHUNK, F.shiftright("line_no", CHUNK_BITS))
    # At least as many tasks as cores, since parsing is bound by the processor, and enough for
    # their lines to be sorted without spilling.
    tasks = max(
        -(-raw.count() // LINES_PER_TASK),
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        raw.rdd.getNumPartitions(),
    )
    dealt = chunked.repartition(tasks, "file_name", CHUNK)
    return dealt.sortWithinPartitions("file_name", CHUNK, "line_no")


def count_in_chunks(lines: DataFrame) -> DataFrame:
    """Adds ``_nth``: how many lines of the chunk are kept, up to and including this one.
    Lines from ``in_chunks`` are not shuffled or sorted again."""
    so_far = Window.partitionBy("file_name", CHUNK).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return lines.withColumn(NTH, F.count_if("kept").over(so_far))


def play_ids_of_chunks(lines: DataFrame) -> DataFrame:
    """The kept lines among ``lines``, which have ``_chunk`` and ``_nth``, with the ``playid``
    that ``assign_play_ids`` gives them.  Lines stay where they are.

    ``_nth`` grows by one from each kept line of a chunk to the next, from any first number.
    """
    kept = lines.filter("kept").withColumn("_key", F.struct(file_prefix().alias("prefix"), "file_name", CHUNK))
    before = Window.partitionBy("_key.prefix").orderBy("_key.file_name", f"_key.{CHUNK}").rowsBetween(Window.unboundedPreceding, -1)
    counts = kept.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"), F.min(NTH).alias("_first"))
    earlier = F.coalesce(F.sum("_n").over(before), F.lit(0))
    starts = counts.select("_key", (earlier - F.col("_first")).alias("_start"))
    # One short row per file, or per chunk of a large one: no more than a listing of the files.
    numbered = kept.join(F.broadcast(starts), "_key")
    playid = F.format_string("%s_%08d", F.col("_key.prefix"), F.col("_start") + F.col(NTH))
    return numbered.withColumn("playid", playid).drop("_key", "_start", CHUNK, NTH)


def with_numbers(kept: DataFrame) -> DataFrame:
    """Adds ``_chunk`` and ``_nth`` to lines that have a ``playid``, for numbering them anew
    once whole files came or went.  Lines stay where they are."""
    number = F.substring_index("playid", "_", -1).cast("long")
    return kept.withColumns({CHUNK: F.shiftright("line_no", CHUNK_BITS), NTH: number})

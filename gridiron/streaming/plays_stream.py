"""Structured Streaming ingest of play-log files as they land.

Deliveries land in a folder, either as text files (one play-log file each)
or as Parquet files of raw lines (``file_name, line_no, value, file_time``)
holding whole play-log files.  Spark's file source tracks which landed files
each micro-batch read in the query's checkpoint, so a restarted query resumes
with the first unread file.

* ``start_plays_stream`` merges every micro-batch into the incremental
  tables of ``gridiron.plans.incremental`` through ``foreachBatch``.  The
  merge skips files it has merged before, so a micro-batch replayed after a
  failure gives the same tables: exactly-once results on an at-least-once sink.
  Results of games reported earlier are corrected when late lines arrive.
  A live field-goal board is kept from field-goal counts per plays
  partition (file prefix and game bucket): a micro-batch recounts only the
  partitions it rewrote, and the board sums that small table, so its cost
  does not grow with the plays.
* ``start_reject_counts_stream`` keeps running counts of rejected lines per
  reason as a streaming aggregation whose state lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..functions.numbering import dense_number
from ..functions.settings import COMPILED_PARSE, settings
from ..operators import parse
from ..operators.games import field_goals
from ..plans import incremental
from ..plans.files import Files
from ..functions.text import ratio

RAW_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("file_time", TimestampType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
    ]
)

COUNTS = "fg_counts"
COUNT_KEYS = [incremental.VERSION, *incremental.PARTITIONS]

COUNTS_SCHEMA = StructType(
    [
        StructField(incremental.VERSION, StringType(), True),
        StructField(incremental.PREFIX, StringType(), True),
        StructField(incremental.BUCKET, IntegerType(), True),
        StructField("quarter", IntegerType(), True),
        StructField("attmp", LongType(), True),
        StructField("nummade", LongType(), True),
    ]
)


def landed_lines(spark: SparkSession, landing: str, fmt: str = "parquet",
                 files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files landing in ``landing``.

    ``fmt='parquet'``: files of raw lines.  ``fmt='text'``: play-log text
    files; each micro-batch numbers its lines per file (see
    ``number_text_batch``).
    """
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "parquet":
        return reader.schema(RAW_LINE_SCHEMA).parquet(landing)
    if fmt == "text":
        return reader.option("lineSep", "\n").text(landing).select(
            "value",
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("file_time"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    raise ValueError(f"unknown landing format: {fmt!r}")


def number_text_batch(batch: DataFrame) -> DataFrame:
    """Line numbers for one micro-batch of text lines: each split is numbered
    in read order and offset by the lines of earlier splits of its file."""
    ordered = batch.withColumn("_read_order", F.monotonically_increasing_id())
    numbered = dense_number(ordered, ["file_name"], ["_block"], "_read_order", "_idx",
                            chunk_bits=62)
    return numbered.select(
        "file_name", (F.col("_idx") + 1).alias("line_no"), "value", "file_time"
    )


def _live_counts(spark: SparkSession, state: incremental.RefreshState) -> DataFrame:
    # A version of a partition never changes, so counting it twice after a stop
    # gives equal rows, which distinct() merges.
    if not Files(spark).exists(state.path(COUNTS)):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    live = incremental.live_partitions(spark, state).filter(F.col("table") == "plays")
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(state.path(COUNTS)).distinct()
    return counts.join(live.select(*COUNT_KEYS), COUNT_KEYS, "left_semi")


def update_counts(spark: SparkSession, state: incremental.RefreshState) -> None:
    """Counts the field goals of every current plays partition that has no
    counts yet: attempts and makes per quarter, and a row with a NULL quarter
    that marks the partition as counted."""
    live = incremental.live_partitions(spark, state)
    counted = _live_counts(spark, state).select(*COUNT_KEYS)
    missing = live.join(counted, COUNT_KEYS, "left_anti").filter(F.col("table") == "plays")
    plays = incremental.read_table(spark, state, "plays", missing)
    counts = (
        field_goals(plays)
        .filter(F.col("quarter").isNotNull())
        .groupBy(*COUNT_KEYS, "quarter")
        .agg(
            F.count(F.lit(1)).alias("attmp"),
            F.count_if(F.coalesce(F.col("isgoalgood"), F.lit(False))).alias("nummade"),
        )
    )
    marks = missing.select(
        *COUNT_KEYS,
        F.lit(None).cast("int").alias("quarter"),
        F.lit(0).cast("long").alias("attmp"),
        F.lit(0).cast("long").alias("nummade"),
    )
    # One file, so that it appears whole or not at all.
    counts.unionByName(marks).coalesce(1).write.mode("append").parquet(state.path(COUNTS))


def board_from_counts(counts: DataFrame) -> DataFrame:
    """``attmp, nummade, fgperc, quarter`` per quarter with a made kick,
    summed over the counts per partition."""
    return (
        counts.filter(F.col("quarter").isNotNull())
        .groupBy("quarter")
        .agg(F.sum("attmp").alias("attmp"), F.sum("nummade").alias("nummade"))
        .filter(F.col("nummade") > 0)
        .select("attmp", "nummade", ratio(F.col("nummade"), F.col("attmp")).alias("fgperc"), "quarter")
    )


def _merge_batch(state: incremental.RefreshState, fmt: str, board: bool):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = number_text_batch(batch) if fmt == "text" else batch
        incremental.apply_batch(spark, state, raw)
        if board:
            update_counts(spark, state)

    return merge


def start_plays_stream(
    spark: SparkSession,
    landing: str,
    state: incremental.RefreshState,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
    available_now: bool = True,
    board: bool = True,
) -> StreamingQuery:
    """Starts the ingest stream; with ``available_now`` it stops once every
    landed file is merged."""
    writer = (
        landed_lines(spark, landing, fmt, files_per_trigger)
        .writeStream.foreachBatch(_merge_batch(state, fmt, board))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def reject_counts_stream(lines: DataFrame) -> DataFrame:
    """Running ``reason, n`` over a stream of raw lines (stateless parse,
    then a streaming aggregate kept in the state store)."""
    return parse.reject_counts(parse.parse_lines(lines.select("file_name", "line_no", "value")))


def start_reject_counts_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps ``out`` equal to the reject counts of every landed line; the
    complete counts replace ``out`` after each micro-batch, so a replayed
    micro-batch writes the same table."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        # Unlike coalesce, this leaves the counting itself to many tasks.
        counts.repartition(1).write.mode("overwrite").parquet(out)

    writer = (
        reject_counts_stream(landed_lines(spark, landing, "parquet", files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A stream keeps the settings with which it starts.
    with settings(spark, COMPILED_PARSE):
        return writer.start()


def read_board(spark: SparkSession, state: incremental.RefreshState) -> DataFrame:
    """The field-goal board as of the last merged micro-batch."""
    return board_from_counts(_live_counts(spark, state))

"""From raw documents to training tokens, in stages.

Each stage takes (spark, docs, folder of tables) and returns the documents that
it keeps, edited where that is its task; the last one returns tokens.  ``run``
writes every stage's result as a table, so a later stage reads files instead of
repeating earlier work.

A stage's result must be written before the next stage begins: that one first removes
the intermediate tables that the stage before made for itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import decontaminate, jobs, line_dedup, near_dedup, quality_rules
from gridiron.llm.staging import listed, remove_listed, stage
from gridiron.plans.workspace import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Intermediate tables of the stage that ran last.
_left: list[str] = []


def tidy(function: Stage) -> Stage:
    """The stage, after removing what the one before has left."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        remove_listed(spark, _left)
        with listed(_left):
            return function(spark, docs, folder)

    return run_stage


@tidy
def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.judge(docs).where("kept").select(docs.columns)


@tidy
def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of an earlier one.  A document of which
    nothing is left goes; ``n_chars`` follows the text."""
    edited = line_dedup.remove_repeated_lines(docs)
    changed = F.size("removed_lines") > 0
    left = edited.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length).select(docs.columns)


@tidy
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or any if
    none has one.  Every row counts by itself, so copies without an id and rows
    that repeat an id go too, and rows that share only their id all stay."""
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_dedup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    kept = members.groupBy("component_id").agg(F.min(order)["_row"].alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


@tidy
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return decontaminate.find_benchmark(docs, benchmark).where("n_hit = 0").select(docs.columns)


@tidy
def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text that
    they decode to."""
    return jobs.token_digests(docs, keep_ids=True)


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_text),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    remove_listed(spark, _left)
    return docs

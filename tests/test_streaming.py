"""Structured Streaming ingest against the batch ingest of the same files."""

import os
import tempfile
from gridiron.operators.games import field_goals
from gridiron.plans.build import ingest
from gridiron.reports.kicking import fg_by_quarter
from gridiron.sources.raw import lines_from_table
from gridiron.streaming import plays_stream

from helpers import rows_as_set


def _raw(spark, sf0001):
    return lines_from_table(spark.read.parquet(f"{sf0001}/play_lines.parquet"))


def test_reject_counts_stream(spark, sf0001):
    raw = _raw(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw.select(*plays_stream.RAW_LINE_SCHEMA.fieldNames()).repartition("file_name").write.parquet(
        f"{root}/landing")
    query = plays_stream.start_reject_counts_stream(
        spark, f"{root}/landing", f"{root}/counts", f"{root}/checkpoint", files_per_trigger=2)
    query.awaitTermination()
    expected = ingest(raw, persist=False).reject_counts()
    assert rows_as_set(spark.read.parquet(f"{root}/counts")) == rows_as_set(expected)

"""Invariants of the ingest over the provided tables, odd rows included."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from gridiron.plans.build import ingest
from gridiron.sources.raw import lines_from_table

from helpers import rows_as_set


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    raw = lines_from_table(spark.read.parquet(f"{folder}/play_lines.parquet"))
    run = ingest(raw, persist=True)
    yield raw, run
    run.unpersist()


def test_every_line_is_kept_or_rejected(tables):
    raw, run = tables
    counts = run.lines.groupBy("kept").count().collect()
    assert sum(r["count"] for r in counts) == raw.count()
    n_rejects = run.reject_counts().agg(F.sum("n")).first()[0] or 0
    assert n_rejects == run.lines.filter(~F.col("kept")).count()
    assert run.lines.filter(F.col("kept") == F.col("reason").isNotNull()).count() == 0


def test_playids_unique_and_one_result_per_game(tables):
    _, run = tables
    assert run.kept.select("playid").distinct().count() == run.kept.count()
    assert run.results.select("game").distinct().count() == run.results.count()
    finished = {r["game"] for r in run.results.collect()}
    assert {r["game"] for r in run.plays.select("game").distinct().collect()} == finished
    per_game = run.plays.groupBy("game").agg(
        F.countDistinct("winner", "hometeamscore", "awayteamscore").alias("n"))
    assert per_game.filter(F.col("n") != 1).count() == 0


def test_independent_of_input_partitioning(spark, tables):
    raw, run = tables
    shuffled = raw.repartition(7, "value").sortWithinPartitions(F.rand(3))
    again = ingest(shuffled, persist=False).plays
    assert rows_as_set(again) == rows_as_set(run.plays)


def test_playid_numbering_matches_brute_force(tables):
    _, run = tables
    kept = run.kept.select("file_name", "line_no", "playid").collect()
    by_prefix = collections.defaultdict(list)
    for r in kept:
        by_prefix[r["file_name"].split("_", 1)[0]].append((r["file_name"], r["line_no"]))
    expected = {}
    for prefix, keys in by_prefix.items():
        for i, key in enumerate(sorted(keys)):
            expected[key] = f"{prefix}_{i:08d}"
    assert {(r["file_name"], r["line_no"]): r["playid"] for r in kept} == expected

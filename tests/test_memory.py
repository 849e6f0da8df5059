"""Steps over all plays work without sorting wide rows in one task."""

import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridiron.functions.settings import UNSORTED_WRITE, settings
from gridiron.operators import ids
from gridiron.operators.games import distinct_plays, repeated_hashes
from gridiron.plans.build import ingest, write_ingest
from gridiron.reports import scoring
from gridiron.sources.plays_io import save_plays

from helpers import line_a, line_b, raw_files, raw_lines, rows_as_set

RUN = "(9:00) A.Runner to TB 30 for 3 yards."


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plays(spark):
    # Made-up play-log lines; the second file repeats some of the first.
    lines = [line_a(RUN, quarter="4", minutes=str(k)) for k in range(12)]
    raw = raw_files(spark, {"2005_a.csv": [*lines, lines[0]], "2005_b.csv": lines[3:6]})
    return ingest(raw, persist=False).plays.localCheckpoint()


def test_lines_are_sorted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(ids, "LINES_PER_TASK", 2)
    raw = raw_lines(spark, [line_a(RUN)] * 60)
    assert ids.in_chunks(raw).rdd.getNumPartitions() == 30


def test_play_ids_need_one_shuffle_of_the_lines(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.createDataFrame([("2005_a.csv", 3, "x"), ("2005_a.csv", 9, "y")], "file_name string, line_no long, value string")
        numbered = ids.assign_play_ids(lines)
        assert "SortMergeJoin" not in plan_of(numbered)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    ids_by_line = sorted(tuple(r) for r in numbered.select("line_no", "playid").collect())
    assert ids_by_line == [(3, "2005_00000000"), (9, "2005_00000001")]


def test_lines_are_numbered_anew_where_they_are(spark):
    # Made-up lines; the numbers go on from file to file, and b.csv is taken out.
    schema = "file_name string, line_no long"
    before = ids.assign_play_ids(spark.createDataFrame(
        [("2005_a.csv", 2), ("2005_a.csv", 5), ("2005_b.csv", 1), ("2005_c.csv", 4), ("2005_c.csv", 20_000)], schema
    )).localCheckpoint()
    left = before.where("file_name <> '2005_b.csv'")
    anew = ids.play_ids_of_chunks(ids.with_numbers(left).drop("playid").withColumn("kept", F.lit(True)))
    assert "SortMergeJoin" not in plan_of(anew)
    assert rows_as_set(anew.select("file_name", "line_no", "playid")) == rows_as_set(ids.assign_play_ids(left.drop("playid")))


def test_tables_of_the_parse_are_packed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = write_ingest(raw_lines(spark, [line_a(RUN, quarter="4")]), folder)
    for table in (run.lines, run.plays):
        assert table.inputFiles() and all(name.endswith(".zstd.parquet") for name in table.inputFiles())


def test_descriptions_are_stored_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = write_ingest(raw_lines(spark, [line_a(RUN, quarter="4"), line_b(RUN), ",,,"]), folder)
    assert "playdesc" not in spark.read.parquet(f"{run.folder}/lines").columns
    assert [r["playdesc"] for r in run.lines.orderBy("line_no").collect()] == [RUN, RUN, None]


def test_games_are_summed_up_without_sorting_plays(plays):
    assert "SortAggregate" not in plan_of(scoring.game_summaries(plays))


def test_only_repeated_plays_are_compared(plays):
    repeated = repeated_hashes(plays)
    assert repeated.count() == 4
    once = distinct_plays(plays, repeated)
    assert rows_as_set(once) == rows_as_set(distinct_plays(plays))
    assert once.count() == 12 and once.agg(F.sum("copies")).first()[0] == 16


def test_seasons_are_written_without_sorting_plays(spark, plays, monkeypatch):
    (key, value), = UNSORTED_WRITE.items()
    seen, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        seen.append(spark.conf.get(key))
        return write(self, *args, **kwargs)

    before = spark.conf.get(key)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    save_plays(plays, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/plays")
    assert seen == [value] and spark.conf.get(key) == before


def test_settings_come_back_after_a_failure(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    with pytest.raises(ValueError), settings(spark, {key: "8000"}):
        assert spark.conf.get(key) == "8000"
        raise ValueError
    assert spark.conf.get(key) == before

"""Round trips of the plays table through its published formats."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridiron.operators import ids
from gridiron.plans import jobs
from gridiron.plans.build import ingest, write_ingest
from gridiron.plans.etl import published_plays, run_etl
from gridiron.plans.published import REPORTS, Published, publish_reports
from gridiron.schemas import PLAYS_COLUMNS
from gridiron.sources.plays_io import read_plays, write_plays
from gridiron.sources.versions import current
from gridiron.sources.raw import lines_from_table, read_text_lines

from helpers import RAW_SCHEMA, line_a, raw_files, raw_lines, rows_as_set


def sample_plays(spark):
    values = [
        line_a("K.Boot kicks 65 yards from TA 35 to end zone."),
        line_a("  spaced  (1:00) L.Legs up the middle.  ", down="", yardline=""),
        line_a("END GAME", quarter="4", minutes="0", seconds="0", year=""),
    ]
    return ingest(raw_lines(spark, values), persist=False).plays


def test_tsv_round_trip(spark):
    plays = sample_plays(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "plays")
    write_plays(plays, path, "tsv")
    back = read_plays(spark, path, "tsv")
    assert back.columns == PLAYS_COLUMNS
    assert rows_as_set(back) == rows_as_set(plays)
    folder = current(spark, path)
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.startswith("part"))
    assert "\\N" in text and '"' not in text


def test_parquet_round_trip_partitioned(spark):
    plays = sample_plays(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "plays")
    write_plays(plays, path, "parquet")
    assert any(d.startswith("year=") for d in os.listdir(current(spark, path)))
    back = read_plays(spark, path, "parquet")
    assert back.columns == PLAYS_COLUMNS
    assert rows_as_set(back) == rows_as_set(plays)
    # A second write replaces the table, also with rows that come from the first.
    write_plays(back.limit(1), path, "parquet")
    assert read_plays(spark, path, "parquet").count() == 1
    # One that stops half-way leaves the table as it was.
    broken = plays.withColumn("quarter", F.raise_error(F.lit("stopped on purpose")).cast("int"))
    with pytest.raises(Exception, match="stopped on purpose"):
        write_plays(broken, path, "parquet")
    assert read_plays(spark, path, "parquet").count() == 1


def test_text_folder_reader_keeps_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "2005_week01.csv"), "w", newline="") as out:
        out.write("first\r\n\n,,,\r\nlast")
    lines = read_text_lines(spark, folder).orderBy("line_no").collect()
    assert [(r["line_no"], r["value"]) for r in lines] == [
        (1, "first\r"), (2, ""), (3, ",,,\r"), (4, "last")]
    assert lines[0]["file_name"] == "2005_week01.csv"


def test_run_etl_twice_same_table(spark, sf0001):
    raw = lines_from_table(spark.read.parquet(f"{sf0001}/play_lines.parquet"))
    salaries = spark.read.parquet(f"{sf0001}/salary_lines.parquet")
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = rows_as_set(published_plays(spark, run_etl(spark, raw, salaries, out_dir)))
    second_out = run_etl(spark, raw.repartition(5), salaries, out_dir)
    second = rows_as_set(published_plays(spark, second_out))
    assert first == second
    assert spark.table("plays").count() == len(first)
    assert spark.table("salaries").count() == salaries.count()
    quarantine = spark.read.parquet(second_out.quarantine_path)
    assert quarantine.count() + len(first) <= raw.count()
    counts = spark.read.parquet(second_out.reject_counts_path)
    assert counts.agg(F.sum("n")).first()[0] == quarantine.count()
    # The run's staging tables are gone; only the published versions remain.
    assert sorted(os.listdir(current(spark, out_dir))) == ["plays", "quarantine", "reject_counts", "salaries"]
    assert sorted(f.partition("-")[0] for f in os.listdir(out_dir)) == ["_versions", "version", "version"]


def test_written_ingest_equals_lazy_ingest(spark, data_root):
    raw = lines_from_table(spark.read.parquet(os.path.join(data_root, "odd", "play_lines.parquet")))
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = write_ingest(raw, location)
    assert len(os.listdir(location)) == 1
    lazy = ingest(raw, persist=False)
    for name in ["lines", "kept", "results", "plays"]:
        got, expected = getattr(written, name), getattr(lazy, name)
        assert sorted(got.columns) == sorted(expected.columns), name
        columns = sorted(expected.columns)
        assert rows_as_set(got, columns) == rows_as_set(expected, columns), name
    assert rows_as_set(written.rejects()) == rows_as_set(lazy.rejects())
    written.unpersist()
    assert os.listdir(location) == []


def test_plays_are_written_without_shuffling_them(spark, monkeypatch):
    monkeypatch.setattr(ids, "CHUNK_BITS", 2)
    # Made-up play-log lines, every fifth of them rejected.
    run = "(9:00) A.Runner to TB 30 for 3 yards."
    files = {
        f"2005_week0{n}.csv": [line_a(run, quarter="4", minutes=str(k)) if k % 5 else ",,," for k in range(1, 30)]
        for n in (1, 2)
    }
    raw = raw_files(spark, files).repartition(3)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        written = write_ingest(raw, tempfile.mkdtemp(prefix="run-", dir="/tmp"), keep_plays=False)
        plan = written.plays._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        expected = ingest(raw, persist=False).plays
        assert rows_as_set(written.plays) == rows_as_set(expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_written_ingest_of_no_lines(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    written = write_ingest(raw, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert [getattr(written, n).count() for n in ["lines", "kept", "results", "plays"]] == [0] * 4
    assert written.plays.columns == PLAYS_COLUMNS


def test_new_files_reach_the_refresh_and_the_reports(spark):
    # Made-up play-log lines; the second file arrives between two runs.
    data_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kick = "(0:10) A.Kicker 30 yard field goal is GOOD."
    for n, game in enumerate(["20050911_TA@TB", "20050918_TC@TD"], start=1):
        raw = raw_lines(spark, [line_a(kick, game=game, quarter="4", minutes="0")], f"2005_{n}.csv")
        raw.write.mode("append").parquet(f"{data_dir}/play_lines.parquet")
        salaries = spark.createDataFrame([("s.csv", 1, "A.Kicker,K,TA,100,2005")],
                                         "file_name string, line_no long, value string")
        salaries.write.mode("overwrite").parquet(f"{data_dir}/salary_lines.parquet")
        assert jobs.run_etl(spark, data_dir).count() == n
        assert [r["attmp"] for r in jobs.fg_by_quarter(spark, data_dir).collect()] == [n]


def test_published_reports_equal_the_jobs_and_replace_each_other(spark, sf0001):
    plays, salaries = jobs.attach_results(spark, sf0001), jobs.read_salaries(spark, sf0001)
    names = spark.read.parquet(f"{sf0001}/watch_names.parquet")
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_reports(Published(plays.limit(0), salaries.limit(0), names), out_dir)
    totals = publish_reports(Published(plays, salaries, names), out_dir)
    stored = current(spark, out_dir)
    assert sorted(os.listdir(stored)) == sorted(REPORTS)
    for name in REPORTS:
        report = getattr(jobs, name)(spark, sf0001)
        assert rows_as_set(spark.read.parquet(f"{stored}/{name}")) == rows_as_set(report), name
        rows = [r.asDict() for r in report.collect()]
        for t in totals.where(F.col("report") == name).collect():
            values = [r[t["measure"]] for r in rows if r[t["measure"]] is not None]
            assert (t["n_rows"], t["filled"]) == (len(rows), len(values))
            assert t["total"] == (pytest.approx(sum(values)) if values else None)
    assert rows_as_set(totals) == rows_as_set(jobs.published_reports(spark, sf0001))

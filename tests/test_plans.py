"""Physical plans: built-in functions only, pruned scans, pruned partitions."""

import os
import tempfile

import pytest
from gridiron.functions.settings import settings
from gridiron.operators.games import field_goals
from gridiron.plans import jobs
from gridiron.plans.build import ingest
from gridiron.reports import drives, kicking, scoring
from gridiron.sources.plays_io import read_plays, write_plays
from gridiron.sources.raw import lines_from_table

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def published(spark, sf0001):
    raw = lines_from_table(spark.read.parquet(f"{sf0001}/play_lines.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "plays")
    write_plays(ingest(raw, persist=False).plays, path, "parquet")
    return read_plays(spark, path, "parquet")


@pytest.mark.parametrize("name", ["split_rejects", "attach_results", "third_down_mix",
                                  "passer_splits", "fg_situation_board", "resent_files",
                                  "points_by_source", "file_inventory"])
def test_no_python_in_plans(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_parse_is_one_codegen_stage(spark, sf0001):
    from gridiron.operators import parse

    raw = lines_from_table(spark.read.parquet(f"{sf0001}/play_lines.parquet"))
    plan = plan_of(parse.parse_lines(raw))
    assert "Exchange" not in plan
    assert plan.count("*(") >= 1


def test_season_filter_prunes_partitions(published):
    plan = plan_of(scoring.points_by_source_era(published))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_scans_read_only_needed_columns(published):
    plan = plan_of(kicking.fg_by_quarter(field_goals(published)))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "playdesc" not in schema and "offensescore" not in schema
    assert "PushedFilters: [IsNotNull(playtype), EqualTo(playtype,FIELDGOAL)" in plan


def test_points_added_shuffles_plays_by_game_only(published):
    with settings(published.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(drives.points_added(published))
    # Both passes over a game's plays, and the averages by down and yard line.
    assert plan.count("Exchange hashpartitioning(game") == 2, plan
    assert plan.count("Exchange hashpartitioning(down") == 1, plan

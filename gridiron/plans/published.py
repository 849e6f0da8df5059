"""Every report over the published tables, stored together.

Raw lines are parsed once, by the refresh that publishes plays and salaries
(``etl.run_etl``).  The reports here read those tables only.  A run stores each report as a
table of its own, and all of them become current at once (``sources.versions``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.games import field_goals
from ..reports import kicking, passing, payroll, scoring
from ..sources.versions import new_version, publish

NUMERIC_TYPES = {"int", "bigint", "float", "double"}


@dataclass
class Published:
    """The tables that reports are made from."""

    plays: DataFrame
    salaries: DataFrame
    watch_names: DataFrame

    @property
    def fgs(self) -> DataFrame:
        return field_goals(self.plays)


REPORTS: dict[str, Callable[[Published], DataFrame]] = {
    "third_down_mix": lambda t: passing.third_down_mix(t.plays),
    "passer_splits": lambda t: passing.passer_splits(t.plays),
    "kicker_careers": lambda t: kicking.kicker_careers(t.plays),
    "late_game_kicker_careers": lambda t: kicking.late_game_kicker_careers(t.plays),
    "late_kick_outcomes": lambda t: kicking.late_kick_outcomes(t.fgs),
    "fg_by_quarter": lambda t: kicking.fg_by_quarter(t.fgs),
    "fg_by_quarter_losing": lambda t: kicking.fg_by_quarter_losing(t.fgs),
    "fg_by_quarter_winning": lambda t: kicking.fg_by_quarter_winning(t.fgs),
    "fg_by_quarter_tied": lambda t: kicking.fg_by_quarter_tied(t.fgs),
    "fg_by_quarter_clutch": lambda t: kicking.fg_by_quarter_clutch(t.fgs),
    "clutch_fg_by_distance": lambda t: kicking.clutch_fg_by_distance(t.fgs),
    "fg_distance_bands": lambda t: kicking.fg_distance_bands(t.fgs),
    "clutch_fg_distance_bands": lambda t: kicking.clutch_fg_distance_bands(t.fgs),
    "clutch_fg_by_minute": lambda t: kicking.clutch_fg_by_minute(t.fgs),
    "pressure_fg_by_second": lambda t: kicking.pressure_fg_by_second(t.fgs),
    "best_pressure_kickers": lambda t: kicking.best_pressure_kickers(t.fgs),
    "best_pressure_kickers_era": lambda t: kicking.best_pressure_kickers_era(t.fgs),
    "salary_history": lambda t: payroll.salary_history(t.salaries, t.watch_names),
    "points_by_source": lambda t: scoring.points_by_source(t.plays),
    "points_by_source_era": lambda t: scoring.points_by_source_era(t.plays),
    "kicker_payroll": lambda t: payroll.kicker_payroll(t.salaries),
    "skill_position_payroll": lambda t: payroll.skill_position_payroll(t.salaries),
    "payroll_by_position": lambda t: payroll.payroll_by_position(t.salaries),
}


def _totals(name: str, report: DataFrame) -> DataFrame:
    """``report, measure, n_rows, filled, total`` for each numeric column of a report."""
    measures = [c for c, kind in report.dtypes if kind in NUMERIC_TYPES]
    counted = [
        F.struct(F.lit(c).alias("measure"), F.count(c).alias("filled"), F.sum(F.col(c).cast("double")).alias("total"))
        for c in measures
    ]
    summed = report.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*counted).alias("counted"))
    return summed.select(F.lit(name).alias("report"), "n_rows", F.inline("counted")).select(
        "report", "measure", "n_rows", "filled", "total"
    )


def publish_reports(tables: Published, out_dir: str) -> DataFrame:
    """Runs and stores every report as the current version of ``out_dir``, one folder
    each, and returns control totals: the rows of each report, and how many values each of
    its numeric columns has and what they add up to (NULL without a value)."""
    spark = tables.plays.sparkSession
    version = new_version(out_dir)
    totals = []
    for name, report in REPORTS.items():
        report(tables).write.parquet(f"{version}/{name}")
        totals.append(_totals(name, spark.read.parquet(f"{version}/{name}")))
    publish(spark, version)
    return reduce(DataFrame.union, totals)

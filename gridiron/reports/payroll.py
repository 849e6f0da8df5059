"""Salary reports over the typed salaries table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ratio

SKILL_POSITIONS = ["QB", "RB", "WR", "TE"]


def salary_history(salaries: DataFrame, names: DataFrame) -> DataFrame:
    """Every salary row whose name equals a name in ``names`` (column
    ``name``) exactly.  A name listed twice still returns each row once.
    Sorted by name descending, then year ascending."""
    watched = names.select("name").filter(F.col("name").isNotNull())
    return (
        salaries.join(watched, "name", "left_semi")
        .select("name", "pos", "team", "salary", "year")
        .orderBy(F.col("name").desc(), F.col("year").asc())
    )


def _payroll(salaries: DataFrame, positions: Sequence[str], names: tuple[str, str, str]) -> DataFrame:
    total, count, per = names
    rows = salaries.filter(F.col("pos").isin(*positions))
    return rows.agg(
        F.sum("salary").alias(total), F.count(F.lit(1)).alias(count)
    ).select(total, count, ratio(F.col(total), F.col(count)).alias(per))


def kicker_payroll(salaries: DataFrame) -> DataFrame:
    """``kickersal, totalks, kickersalpp`` for rows with position exactly
    'K'; the row count includes NULL salaries.  Always one row."""
    return _payroll(salaries, ["K"], ("kickersal", "totalks", "kickersalpp"))


def skill_position_payroll(salaries: DataFrame) -> DataFrame:
    """``kickersal, totalp, salpp`` for QB, RB, WR and TE pooled."""
    return _payroll(salaries, SKILL_POSITIONS, ("kickersal", "totalp", "salpp"))


def payroll_by_position(salaries: DataFrame) -> DataFrame:
    """``totalsalary, pos, totalpperpos, salperpos`` per position as
    written; the count and average use non-NULL salaries only.  Highest
    average first."""
    return (
        salaries.groupBy("pos")
        .agg(F.sum("salary").alias("totalsalary"), F.count("salary").alias("totalpperpos"))
        .select(
            "totalsalary",
            "pos",
            "totalpperpos",
            ratio(F.col("totalsalary"), F.col("totalpperpos")).alias("salperpos"),
        )
        .orderBy(F.col("salperpos").desc())
    )


def kicker_value(plays: DataFrame, salaries: DataFrame) -> DataFrame:
    """``qb, team, year, attempts, made, points, pay, pay_per_point``: what each kicker
    scored for a team in a season against what that team paid.

    ``plays`` hold each play once.  Pay sums the kicker salaries of that name, team and year,
    each different row once; it is NULL if there is none, and for plays without a season.
    Kickers are told apart by team and season, so namesakes elsewhere don't count.
    """
    kicks = plays.where(F.col("playtype").isin("FIELDGOAL", "EXTRAPOINT") & (F.col("qb") != ""))
    goal, good = F.col("playtype") == "FIELDGOAL", F.col("isgoalgood")
    scored = (
        kicks.groupBy("qb", F.col("offense").alias("team"), "year")
        .agg(
            F.count_if(goal).alias("attempts"),
            F.count_if(goal & good).alias("made"),
            F.sum(F.when(good, F.when(goal, 3).otherwise(1)).otherwise(0)).alias("points"),
        )
        .where("attempts > 0")
    )
    kickers = salaries.where(F.upper(F.trim("pos")) == "K").distinct()
    paid = kickers.groupBy(F.col("name").alias("qb"), "team", "year").agg(F.sum(F.col("salary").cast("double")).alias("pay"))
    # A NULL season equals no other, so the join leaves its pay NULL.
    return scored.join(paid, ["qb", "team", "year"], "left").select(
        "qb", "team", "year", "attempts", "made", "points", "pay", ratio(F.col("pay"), F.col("points")).alias("pay_per_point")
    )


def player_stints(plays: DataFrame, salaries: DataFrame) -> DataFrame:
    """``name, team, first_year, last_year, plays, pay, shared``: each player's unbroken runs
    of seasons at a team, as seen in plays or payroll.

    ``plays`` hold each play once, ``salaries`` each salary once.  ``shared`` tells that the
    name is also seen at another team in one of those seasons, so it may be two players.
    Names, teams and seasons that are missing are left out.
    """
    names = F.explode(F.array_distinct(F.array("qb", "offensiveplayer")))
    played = plays.select(names.alias("name"), F.col("offense").alias("team"), "year")
    played = played.groupBy("name", "team", "year").agg(F.count(F.lit(1)).alias("plays"))
    paid = salaries.groupBy("name", "team", "year").agg(F.sum(F.col("salary").cast("double")).alias("pay"))
    # One row per name, team and season, so the windows below see a few rows per name.
    seen = (
        played.unionByName(paid, allowMissingColumns=True)
        .where("name <> '' AND team <> '' AND year IS NOT NULL")
        .groupBy("name", "team", "year")
        .agg(F.sum("plays").alias("plays"), F.sum("pay").alias("pay"))
        .withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy("name", "year")) > 1)
    )
    # Seasons in a row are as far from their running number as their neighbours.
    run = F.col("year") - F.row_number().over(Window.partitionBy("name", "team").orderBy("year")).cast("long")
    return seen.withColumn("run", run).groupBy("name", "team", "run").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
        F.sum("pay").alias("pay"),
        F.bool_or("shared").alias("shared"),
    ).drop("run")

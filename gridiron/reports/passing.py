"""Play selection, passing and ball-carrier reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ratio

MIN_PASS_ATTEMPTS = 400
PASSING_PLAYS = ["PASS", "INTERCEPTION"]


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


def third_down_mix(plays: DataFrame, max_togo: int = 40) -> DataFrame:
    """Share of each play type on third down at each distance up to
    ``max_togo``: ``playtype, yardstogo, down, totalperplay, total,
    percentage``.  ``total`` counts plays of every down at that distance, so
    shares need not sum to 100.  Sorted by distance, share, type."""
    per_type = (
        plays.filter(F.col("yardstogo") <= max_togo)
        .groupBy("yardstogo", "playtype")
        .agg(
            _count_if(F.col("down") == 3).alias("totalperplay"),
            F.count(F.lit(1)).alias("_all"),
        )
    )
    at_distance = Window.partitionBy("yardstogo")
    return (
        per_type.withColumn("total", F.sum("_all").over(at_distance))
        .filter(F.col("totalperplay") > 0)
        .select(
            "playtype",
            "yardstogo",
            F.lit(3).alias("down"),
            "totalperplay",
            "total",
            (ratio(F.col("totalperplay"), F.col("total")) * 100).alias("percentage"),
        )
        .orderBy("yardstogo", "percentage", "playtype")
    )


def passer_splits(plays: DataFrame, min_attempts: int = MIN_PASS_ATTEMPTS) -> DataFrame:
    """Completions, incompletions and completion rate per passer: overall,
    in quarter 4 when level or ahead (``4thw``) and when behind (``4thl``).
    Only PASS plays count.  Passers need ``min_attempts`` attempts and at
    least one play in each of the six counts."""
    passes = plays.filter((F.col("playtype") == "PASS") & F.col("qb").isNotNull())
    complete = ~F.col("incomplete")
    incomplete = F.col("incomplete")
    q4 = F.col("quarter") == 4
    ahead = q4 & (F.col("offensescore") >= F.col("defensescore"))
    behind = q4 & (F.col("offensescore") < F.col("defensescore"))
    counts = passes.groupBy("qb").agg(
        _count_if(complete).alias("ovrcomp"),
        _count_if(incomplete).alias("ovrincomp"),
        _count_if(ahead & complete).alias("4thwcomp"),
        _count_if(ahead & incomplete).alias("4thwincomp"),
        _count_if(behind & complete).alias("4thlcomp"),
        _count_if(behind & incomplete).alias("4thlincomp"),
    )
    six = ["ovrcomp", "ovrincomp", "4thwcomp", "4thwincomp", "4thlcomp", "4thlincomp"]
    keep = F.col("ovrcomp") + F.col("ovrincomp") >= min_attempts
    for name in six:
        keep = keep & (F.col(name) > 0)

    def rate(comp: str, incomp: str) -> Column:
        return ratio(F.col(comp), F.col(comp) + F.col(incomp))

    return counts.filter(keep).select(
        "qb",
        "ovrcomp",
        "ovrincomp",
        rate("ovrcomp", "ovrincomp").alias("cpoverall"),
        "4thwcomp",
        "4thwincomp",
        rate("4thwcomp", "4thwincomp").alias("cp4thw"),
        "4thlcomp",
        "4thlincomp",
        rate("4thlcomp", "4thlincomp").alias("cp4thl"),
    )


def playtype_mix_by_season(plays: DataFrame) -> DataFrame:
    """``year, playtype, n, share``: plays per type and season, and their
    share of the season's plays."""
    per_type = plays.groupBy("year", "playtype").agg(F.count(F.lit(1)).alias("n"))
    season = Window.partitionBy("year")
    return per_type.select(
        "year", "playtype", "n", ratio(F.col("n"), F.sum("n").over(season)).alias("share")
    )


def namesake_passers(plays: DataFrame) -> DataFrame:
    """``qb, year, teams, plays``: passer names credited to two or more
    offenses in one season, a sign that namesakes merge."""
    passes = plays.filter(
        F.col("playtype").isin(*PASSING_PLAYS) & (F.col("qb") != "") & (F.col("offense") != "")
    )
    per_team = passes.groupBy("qb", "year", "offense").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_team.groupBy("qb", "year")
        .agg(F.count(F.lit(1)).alias("teams"), F.sum("_n").alias("plays"))
        .filter(F.col("teams") >= 2)
    )


def approx_distinct_passers(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``year, approx_passers``: estimated distinct passer names per season
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (
        plays.filter(F.col("playtype").isin(*PASSING_PLAYS) & (F.col("qb") != ""))
        .groupBy("year")
        .agg(F.approx_count_distinct("qb", rsd).cast("double").alias("approx_passers"))
    )


def approx_top_ball_carriers(plays: DataFrame, k: int = 10) -> DataFrame:
    """``player, approx_runs``: the ``k`` players with the most RUN plays.

    Counts are exact: a grouped count combines partial counts map-side, so a
    prolific player costs one row per task, and the top ``k`` is a
    distributed take-ordered."""
    runs = (
        plays.filter((F.col("playtype") == "RUN") & (F.col("offensiveplayer") != ""))
        .groupBy(F.col("offensiveplayer").alias("player"))
        .agg(F.count(F.lit(1)).alias("runs"))
    )
    return (
        runs.orderBy(F.col("runs").desc(), F.col("player").asc())
        .limit(k)
        .select("player", F.col("runs").cast("double").alias("approx_runs"))
    )


# Play types that count as going for it on fourth down.
GO_FOR_IT_PLAYS = ["RUN", "PASS", "INTERCEPTION", "SACK", "SCRAMBLE"]


def fourth_down_choices(plays: DataFrame, max_togo: int = 10) -> DataFrame:
    """What teams do on fourth down at each distance up to ``max_togo``:
    ``yardstogo, plays, punts, field_goals, go_for_it, go_rate``.  ``plays``
    counts the fourth-down punts, field goals and attempts to convert (runs,
    passes, interceptions, sacks, scrambles); ``go_rate`` is the share of
    attempts.  Kickoffs, extra points, kneels, spikes, reviews and period
    ends are left out."""
    fourth = plays.filter((F.col("down") == 4) & F.col("yardstogo").between(1, max_togo))
    kind = F.col("playtype")
    return (
        fourth.filter(kind.isin("PUNT", "FIELDGOAL", *GO_FOR_IT_PLAYS))
        .groupBy("yardstogo")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            _count_if(kind == "PUNT").alias("punts"),
            _count_if(kind == "FIELDGOAL").alias("field_goals"),
            _count_if(kind.isin(*GO_FOR_IT_PLAYS)).alias("go_for_it"),
        )
        .withColumn("go_rate", ratio(F.col("go_for_it"), F.col("plays")))
        .orderBy("yardstogo")
    )


MIN_INTERCEPTION_ATTEMPTS = 100


def passer_interception_rates(
    plays: DataFrame, min_attempts: int = MIN_INTERCEPTION_ATTEMPTS
) -> DataFrame:
    """``qb, attempts, interceptions, int_rate``: passes thrown (PASS and
    INTERCEPTION plays) and interceptions per passer over all seasons, for
    passers with at least ``min_attempts``; a play without a passer name
    (NULL or '') belongs to nobody.  Highest rate first, then by name."""
    return (
        plays.filter(
            F.col("playtype").isin(*PASSING_PLAYS) & F.col("qb").isNotNull() & (F.col("qb") != "")
        )
        .groupBy("qb")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("playtype") == "INTERCEPTION").alias("interceptions"),
        )
        .filter(F.col("attempts") >= min_attempts)
        .withColumn("int_rate", ratio(F.col("interceptions"), F.col("attempts")))
        .orderBy(F.col("int_rate").desc(), F.col("qb"))
    )


MIN_TWO_MINUTE_ATTEMPTS = 10
# Game minutes left during the last two minutes of each half: the second
# quarter ends with 30 minutes left in the game, the fourth with none.
TWO_MINUTE_WINDOWS = [(2, 30, 31), (4, 0, 1)]


def two_minute_passing(plays: DataFrame, min_attempts: int = MIN_TWO_MINUTE_ATTEMPTS) -> DataFrame:
    """``qb, attempts, completions, interceptions, comp_rate``: passing in the
    last two minutes of each half (PASS and INTERCEPTION plays), per passer
    with at least ``min_attempts`` such attempts; a play without a passer
    name (NULL or '') belongs to nobody.  Best completion rate first, then
    by name."""
    in_window = F.lit(False)
    for quarter, low, high in TWO_MINUTE_WINDOWS:
        in_window = in_window | (
            (F.col("quarter") == quarter) & F.col("gameminutes").between(low, high)
        )
    return (
        plays.filter(
            F.col("playtype").isin(*PASSING_PLAYS)
            & F.col("qb").isNotNull()
            & (F.col("qb") != "")
            & F.coalesce(in_window, F.lit(False))
        )
        .groupBy("qb")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            _count_if((F.col("playtype") == "PASS") & ~F.col("incomplete")).alias("completions"),
            F.count_if(F.col("playtype") == "INTERCEPTION").alias("interceptions"),
        )
        .filter(F.col("attempts") >= min_attempts)
        .withColumn("comp_rate", ratio(F.col("completions"), F.col("attempts")))
        .orderBy(F.col("comp_rate").desc(), F.col("qb"))
    )


def defender_interceptions(plays: DataFrame) -> DataFrame:
    """``defender, year, interceptions``: interceptions per defender (the
    player named after 'INTERCEPTED by') and season; a play without a
    defender name (NULL or '') belongs to nobody.  By season, then most
    interceptions, then by name."""
    return (
        plays.filter(
            (F.col("playtype") == "INTERCEPTION")
            & F.col("defensiveplayer1").isNotNull()
            & (F.col("defensiveplayer1") != "")
        )
        .groupBy(F.col("defensiveplayer1").alias("defender"), "year")
        .agg(F.count(F.lit(1)).alias("interceptions"))
        .orderBy("year", F.col("interceptions").desc(), "defender")
    )

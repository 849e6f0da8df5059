"""Field-goal and kicker reports.

Shorthand: ``fgs`` are plays with ``playtype = 'FIELDGOAL'``; the margin is
``offensescore - defensescore`` (NULL when a score is NULL, which passes no
margin test); a *clutch* kick has a margin of -3 to -1; a *pressure* kick is
clutch, in quarter 4, with 0 minutes left.

Each report is one scan and one aggregate.  A report whose groups need
each of their counts to be non-zero says so with an explicit ``keep``
filter, as if the counts were joined from separately filtered scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ratio
from ..operators.games import field_goals

MIN_CAREER_ATTEMPTS = 100
CLUTCH_LOW, CLUTCH_HIGH = -3, -1

# Inclusive upper edges of the distance bands, with their labels; longer
# kicks fall in the last band.
DISTANCE_BANDS: list[tuple[int, str]] = [
    (20, "kick20"),
    (30, "kick30"),
    (40, "kick40"),
    (45, "kick45"),
    (50, "kick50"),
    (55, "kick55"),
    (60, "kick60"),
]
LONG_BAND = "kickp"


def margin() -> Column:
    return F.col("offensescore").cast("long") - F.col("defensescore").cast("long")


def is_clutch() -> Column:
    return margin().between(CLUTCH_LOW, CLUTCH_HIGH)


def is_pressure() -> Column:
    return is_clutch() & (F.col("quarter") == 4) & (F.col("gameminutes") == 0)


def distance() -> Column:
    """The kick distance read as an integer; NULL for '' or other text."""
    return F.col("kickdistance").try_cast("int")


def made() -> Column:
    return F.col("isgoalgood")


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


def _by_quarter(fgs: DataFrame, keys: list[str]) -> DataFrame:
    return (
        fgs.filter(F.col("quarter").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("attmp"), _count_if(made()).alias("nummade"))
        .filter(F.col("nummade") > 0)
        .withColumn("fgperc", ratio(F.col("nummade"), F.col("attmp")))
    )


def fg_by_quarter(fgs: DataFrame, condition: Column | None = None) -> DataFrame:
    """``attmp, nummade, fgperc, quarter`` per non-NULL quarter, for kicks
    passing ``condition``; a quarter without a made kick has no row."""
    if condition is not None:
        fgs = fgs.filter(condition)
    return _by_quarter(fgs, ["quarter"]).select("attmp", "nummade", "fgperc", "quarter")


def fg_by_quarter_losing(fgs: DataFrame) -> DataFrame:
    return fg_by_quarter(fgs, margin() < 0)


def fg_by_quarter_winning(fgs: DataFrame) -> DataFrame:
    return fg_by_quarter(fgs, margin() > 0)


def fg_by_quarter_tied(fgs: DataFrame) -> DataFrame:
    return fg_by_quarter(fgs, margin() == 0)


def fg_by_quarter_clutch(fgs: DataFrame) -> DataFrame:
    return fg_by_quarter(fgs, is_clutch())


def fg_situation_board(fgs: DataFrame) -> DataFrame:
    """``situation, quarter, attmp, nummade, fgperc`` for the situations
    all, losing, winning, tied and clutch at once: each kick is tagged with
    every situation it belongs to, and one aggregate serves them all."""
    tags = F.filter(
        F.array(
            F.lit("all"),
            F.when(margin() < 0, F.lit("losing")),
            F.when(margin() > 0, F.lit("winning")),
            F.when(margin() == 0, F.lit("tied")),
            F.when(is_clutch(), F.lit("clutch")),
        ),
        lambda t: t.isNotNull(),
    )
    tagged = fgs.select("quarter", "isgoalgood", F.explode(tags).alias("situation"))
    return _by_quarter(tagged, ["situation", "quarter"]).select(
        "situation", "quarter", "attmp", "nummade", "fgperc"
    )


def late_kick_outcomes(fgs: DataFrame) -> DataFrame:
    """``num, isgoalgood``: field goals in quarter 4 with at most 1 minute
    left, by outcome."""
    return (
        fgs.filter((F.col("quarter") == 4) & (F.col("gameminutes") <= 1))
        .groupBy("isgoalgood")
        .agg(F.count("isgoalgood").alias("num"))
        .select("num", "isgoalgood")
    )


def clutch_fg_by_distance(fgs: DataFrame, min_distance: int = 35) -> DataFrame:
    """``attmp, nummade, fgperc, quarter, kickdistance`` for clutch kicks of
    at least ``min_distance`` yards, per quarter and distance as written."""
    kicks = fgs.filter(is_clutch() & (distance() >= min_distance))
    return _by_quarter(kicks, ["quarter", "kickdistance"]).select(
        "attmp", "nummade", "fgperc", "quarter", "kickdistance"
    )


def distance_band() -> Column:
    d = distance()
    band = None
    for edge, label in DISTANCE_BANDS:
        band = F.when(d <= edge, F.lit(label)) if band is None else band.when(d <= edge, F.lit(label))
    return band.when(d > DISTANCE_BANDS[-1][0], F.lit(LONG_BAND))


def fg_distance_bands(fgs: DataFrame, condition: Column | None = None) -> DataFrame:
    """``band, made, isgoalgood``: kicks per distance band and outcome;
    ``made`` counts kicks of either outcome.  Unreadable distances are in no
    band."""
    if condition is not None:
        fgs = fgs.filter(condition)
    return (
        fgs.select(distance_band().alias("band"), "isgoalgood")
        .filter(F.col("band").isNotNull())
        .groupBy("band", "isgoalgood")
        .agg(F.count(F.lit(1)).alias("made"))
        .select("band", "made", "isgoalgood")
    )


def clutch_fg_distance_bands(fgs: DataFrame) -> DataFrame:
    return fg_distance_bands(fgs, is_clutch())


def clutch_fg_by_minute(fgs: DataFrame) -> DataFrame:
    """``gameminutes, made, total``: clutch kicks of quarter 4 with 0 to 4
    minutes left, by minute and outcome; ``total`` is the outcome itself."""
    return (
        fgs.filter(is_clutch() & (F.col("quarter") == 4) & F.col("gameminutes").between(0, 4))
        .groupBy("gameminutes", "isgoalgood")
        .agg(F.count(F.lit(1)).alias("made"))
        .select("gameminutes", "made", F.col("isgoalgood").alias("total"))
    )


def pressure_fg_by_second(fgs: DataFrame) -> DataFrame:
    """``gameseconds, made, total``: pressure kicks by second and outcome."""
    return (
        fgs.filter(is_pressure())
        .groupBy("gameseconds", "isgoalgood")
        .agg(F.count(F.lit(1)).alias("made"))
        .select("gameseconds", "made", F.col("isgoalgood").alias("total"))
    )


def best_pressure_kickers(
    fgs: DataFrame,
    min_rate: float = 0.75,
    min_attempts: int = 3,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """``qb, att, made, perc``: kickers with at least ``min_attempts``
    pressure kicks, at least one made, and a rate of at least ``min_rate``;
    optionally only seasons ``first`` to ``last``.  Best rate first, then
    most attempts."""
    kicks = fgs.filter(is_pressure() & F.col("qb").isNotNull())
    if first is not None:
        kicks = kicks.filter(F.col("year").between(first, last))
    return (
        kicks.groupBy("qb")
        .agg(F.count(F.lit(1)).alias("att"), _count_if(made()).alias("made"))
        .withColumn("perc", ratio(F.col("made"), F.col("att")))
        .filter((F.col("made") > 0) & (F.col("perc") >= min_rate) & (F.col("att") >= min_attempts))
        .select("qb", "att", "made", "perc")
        .orderBy(F.col("perc").desc(), F.col("att").desc())
    )


def best_pressure_kickers_era(
    fgs: DataFrame, first: int = 2002, last: int = 2009, **kwargs
) -> DataFrame:
    return best_pressure_kickers(fgs, first=first, last=last, **kwargs)


def _careers(plays: DataFrame, min_attempts: int) -> DataFrame:
    kicks = field_goals(plays)
    return (
        kicks.groupBy("qb")
        .agg(_count_if(made()).alias("fgmade"), _count_if(~made()).alias("fgmiss"))
        .filter(
            (F.col("fgmade") > 0)
            & (F.col("fgmiss") > 0)
            & (F.col("fgmade") + F.col("fgmiss") >= min_attempts)
        )
        .select(
            "qb",
            "fgmade",
            "fgmiss",
            ratio(F.col("fgmade"), F.col("fgmade") + F.col("fgmiss")).alias("fgperc"),
            (F.col("fgmade") * 3).alias("ptsscored"),
        )
    )


def kicker_careers(plays: DataFrame, min_attempts: int = MIN_CAREER_ATTEMPTS) -> DataFrame:
    """Career field goals of kickers with ``min_attempts`` or more attempts,
    some made and some missed: ``qb, fgmade, fgmiss, fgperc, ptsscored,
    year``, repeated once per distinct (year, quarter) in which the name
    appears as ``qb`` on any play.  Sorted by year, then rate descending."""
    seen = plays.select("qb", "year", "quarter").distinct()
    return (
        seen.join(_careers(plays, min_attempts), "qb", "inner")
        .select("qb", "fgmade", "fgmiss", "fgperc", "ptsscored", "year")
        .orderBy(F.col("year").asc(), F.col("fgperc").desc())
    )


def late_game_kicker_careers(
    plays: DataFrame, min_attempts: int = MIN_CAREER_ATTEMPTS
) -> DataFrame:
    """Career figures as in ``kicker_careers``, repeated once per distinct
    minute (at most 1) of quarter 4 in which the name appears as ``qb``.
    Sorted by rate descending."""
    seen = (
        plays.filter((F.col("quarter") == 4) & (F.col("gameminutes") <= 1))
        .select("qb", "gameminutes")
        .distinct()
    )
    return (
        seen.join(_careers(plays, min_attempts), "qb", "inner")
        .select("qb", "fgmade", "fgmiss", "fgperc", "ptsscored")
        .orderBy(F.col("fgperc").desc())
    )


def kicker_season_stats(fgs: DataFrame) -> DataFrame:
    """``qb, year, attempts, made, pct, longest`` per kicker and season;
    ``longest`` is the longest readable distance among made kicks."""
    return (
        fgs.groupBy("qb", "year")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            _count_if(made()).alias("made"),
            F.max(F.when(made(), distance())).alias("longest"),
        )
        .select(
            "qb",
            "year",
            "attempts",
            "made",
            ratio(F.col("made"), F.col("attempts")).alias("pct"),
            "longest",
        )
    )


def pressure_kicker_salaries(
    fgs: DataFrame, salaries: DataFrame, min_rate: float = 0.75, min_attempts: int = 3
) -> DataFrame:
    """Salary rows of the best pressure kickers, joined by exact name:
    ``qb, att, made, perc, team, pos, salary, year``."""
    best = best_pressure_kickers(fgs, min_rate, min_attempts)
    pay = salaries.select(F.col("name").alias("qb"), "team", "pos", "salary", "year")
    return best.join(pay, "qb", "inner").select(
        "qb", "att", "made", "perc", "team", "pos", "salary", "year"
    )


def approx_kick_distance_quantiles(fgs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``isgoalgood, n, p50, p90``: exact count and approximate median and
    90th percentile of readable kick distances, per outcome.  The rank error
    is at most ``1 / accuracy`` of the group size."""
    kicks = fgs.select("isgoalgood", distance().alias("d")).filter(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return (
        kicks.groupBy("isgoalgood")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "isgoalgood",
            "n",
            F.get("q", 0).cast("double").alias("p50"),
            F.get("q", 1).cast("double").alias("p90"),
        )
    )


MIN_SPLIT_ATTEMPTS = 10


def kicker_pressure_splits(fgs: DataFrame, min_attempts: int = MIN_SPLIT_ATTEMPTS) -> DataFrame:
    """``qb, att, made, perc, pressure_att, pressure_made, pressure_perc,
    perc_diff``: each kicker's make rate under pressure against the same
    kicker's rate on all field goals.

    Kickers need at least ``min_attempts`` field goals and one pressure kick;
    a kick without a kicker name (NULL or '') belongs to nobody.  One
    aggregate: the pressure counts are ``count_if`` columns beside the
    totals.  Biggest rise under pressure first, then by name.
    """
    pressure = F.coalesce(is_pressure(), F.lit(False))
    return (
        fgs.filter(F.col("qb").isNotNull() & (F.col("qb") != ""))
        .groupBy("qb")
        .agg(
            F.count(F.lit(1)).alias("att"),
            _count_if(made()).alias("made"),
            F.count_if(pressure).alias("pressure_att"),
            _count_if(pressure & made()).alias("pressure_made"),
        )
        .filter((F.col("att") >= min_attempts) & (F.col("pressure_att") > 0))
        .withColumn("perc", ratio(F.col("made"), F.col("att")))
        .withColumn("pressure_perc", ratio(F.col("pressure_made"), F.col("pressure_att")))
        .select(
            "qb", "att", "made", "perc", "pressure_att", "pressure_made", "pressure_perc",
            (F.col("pressure_perc") - F.col("perc")).alias("perc_diff"),
        )
        .orderBy(F.col("perc_diff").desc(), F.col("qb"))
    )


def kicker_distance_profile(fgs: DataFrame, min_attempts: int = MIN_SPLIT_ATTEMPTS) -> DataFrame:
    """``qb, band, attempts, made, rate``: each kicker's field goals per
    distance band (the bands of ``fg_distance_bands``), for kickers with at
    least ``min_attempts`` readable-distance kicks in all.  A kick without a
    kicker name or a readable distance is left out.  By kicker, then band."""
    per_band = (
        fgs.filter(F.col("qb").isNotNull() & (F.col("qb") != ""))
        .select("qb", distance_band().alias("band"), "isgoalgood")
        .filter(F.col("band").isNotNull())
        .groupBy("qb", "band")
        .agg(F.count(F.lit(1)).alias("attempts"), _count_if(made()).alias("made"))
    )
    # At most eight aggregated rows per kicker meet in this window.
    total = F.sum("attempts").over(Window.partitionBy("qb"))
    return (
        per_band.withColumn("_total", total)
        .filter(F.col("_total") >= min_attempts)
        .select("qb", "band", "attempts", "made",
                ratio(F.col("made"), F.col("attempts")).alias("rate"))
        .orderBy("qb", "band")
    )


def winning_kicks(plays: DataFrame) -> DataFrame:
    """``game, playid, team, qb, year, quarter, seconds_left, margin, kickdistance``: the
    field goal that gave its team a lead it never lost again, where a game has one.

    ``plays`` hold each play once; scores are those before a play.  Such a kick is the last
    play at which its team isn't ahead, so one aggregate per game and team finds it.  If a
    kick on the last play takes such a lead back, it is the one that decides.
    """
    timed = plays.where(
        "quarter IS NOT NULL AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL"
        " AND offensescore IS NOT NULL AND defensescore IS NOT NULL"
    ).withColumn("margin", margin())
    good = (F.col("playtype") == "FIELDGOAL") & F.col("isgoalgood") & F.col("margin").between(-2, 0)
    teams = timed.where(good).select("game", F.col("offense").alias("team")).distinct()
    order = F.struct(F.col("quarter"), -F.col("gameminutes"), -F.col("gameseconds"), F.col("playid"))
    seconds = (F.col("gameminutes") * 60 + F.col("gameseconds")).cast("int").alias("seconds_left")
    kick = F.struct("playid", "qb", "year", "quarter", seconds, F.col("margin").cast("int").alias("margin"), "kickdistance")
    own = F.col("offense") == F.col("team")
    behind = F.when(own, F.col("margin")).otherwise(-F.col("margin")) <= 0
    last = F.max(F.struct(order.alias("order"), (own & good).alias("decides"), kick.alias("kick")))
    found = timed.join(teams, "game").where(behind).groupBy("game", "team").agg(last.alias("last")).where("last.decides")
    latest = found.groupBy("game").agg(F.max_by(F.struct("team", "last.kick"), F.col("last.order")).alias("found"))
    return latest.select("game", "found.kick.playid", "found.team", *[f"found.kick.{c}" for c in ("qb", "year", "quarter", "seconds_left", "margin", "kickdistance")])

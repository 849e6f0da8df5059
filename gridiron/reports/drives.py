"""Reports that follow a game play by play: drives, and what a field position is worth.

Both take plays without copies (``operators.games.distinct_plays``).  A game's plays meet in
one task, sorted by true game time; a game has a few hundred of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Play types in which the offense itself can score a touchdown.
SCORING_TYPES = ["RUN", "PASS", "SCRAMBLE"]
TOUCHDOWN_POINTS, FIELD_GOAL_POINTS = 7, 3


def clock() -> Column:
    """Seconds left, from the minutes and seconds of the game clock."""
    return F.col("gameminutes").cast("long") * 60 + F.col("gameseconds")


def half() -> Column:
    """1 or 2 for the halves, 3 for overtime."""
    return F.when(F.col("quarter") <= 2, 1).when(F.col("quarter") <= 4, 2).otherwise(3)


def _timed(plays: DataFrame) -> DataFrame:
    return plays.where("quarter IS NOT NULL AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL")


def _is_touchdown() -> Column:
    return F.col("playtype").isin(SCORING_TYPES) & F.col("touchdown")


def _points() -> Column:
    """Points that the offense makes with a play, NULL if none."""
    good = (F.col("playtype") == "FIELDGOAL") & F.col("isgoalgood")
    return F.when(_is_touchdown(), TOUCHDOWN_POINTS).when(good, FIELD_GOAL_POINTS)


def drive_log(plays: DataFrame) -> DataFrame:
    """One row per drive: ``game``, ``drive`` (its number in the game), ``offense``,
    ``quarter`` and ``yardline`` of its first play, ``n_plays``, ``seconds`` from its first
    to its last play, and ``result``.

    Drives are made of plays with a down, except kickoffs.  A new one starts where the
    offense or the half changes, or after a kickoff.  The result is TOUCHDOWN if the offense
    scored one in it, else it comes from the last play: FIELDGOAL, MISSED, PUNT,
    INTERCEPTION or OTHER.
    """
    in_order = Window.partitionBy("game").orderBy("quarter", F.desc("gameminutes"), F.desc("gameseconds"), "playid")
    is_kickoff = F.coalesce(F.col("playtype") == "KICKOFF", F.lit(False))
    # What a drive has in common: whenever one of these changes, a new drive starts.
    spell = F.struct(F.col("offense"), half().alias("half"), F.col("kickoffs"))
    numbered = (
        _timed(plays)
        .withColumn("kickoffs", F.count_if(is_kickoff).over(in_order))
        .where(F.col("down").isNotNull() & ~is_kickoff)
        .withColumn("starts", ~spell.eqNullSafe(F.lag(spell).over(in_order)))
        .withColumn("drive", F.count_if(F.col("starts")).over(in_order).cast("int"))
    )
    order = F.struct("quarter", -F.col("gameminutes"), -F.col("gameseconds"), "playid")
    first = F.min_by(F.struct("offense", "quarter", "yardline", clock().alias("clock")), order)
    last = F.max_by(F.struct("playtype", "isgoalgood", clock().alias("clock")), order)
    drives = numbered.groupBy("game", "drive").agg(
        first.alias("first"),
        last.alias("last"),
        F.count(F.lit(1)).alias("n_plays"),
        F.coalesce(F.bool_or(_is_touchdown()), F.lit(False)).alias("scored"),
    )
    end = F.col("last.playtype")
    result = (
        F.when(F.col("scored"), "TOUCHDOWN")
        .when(end == "FIELDGOAL", F.when(F.col("last.isgoalgood"), "FIELDGOAL").otherwise("MISSED"))
        .when(end.isin("PUNT", "INTERCEPTION"), end)
        .otherwise("OTHER")
    )
    return drives.select(
        "game",
        "drive",
        "first.offense",
        "first.quarter",
        "first.yardline",
        "n_plays",
        (F.col("first.clock") - F.col("last.clock")).alias("seconds"),
        result.alias("result"),
    )


def with_next_score(plays: DataFrame) -> DataFrame:
    """Plays with a full clock, with ``value``: the points of the first score at that play
    or later in the same half, negative if the other team makes it, and 0 without one.

    A touchdown counts 7 and a field goal 3 for the offense of its play.
    """
    points = _points()
    score = F.when(points.isNotNull(), F.struct(F.col("offense").alias("by"), points.alias("points")))
    # From the last play back, the next score is the latest one seen so far.
    backwards = Window.partitionBy("game", half()).orderBy(
        F.desc("quarter"), "gameminutes", "gameseconds", F.desc("playid")
    )
    following = F.last(score, ignorenulls=True).over(backwards)
    own = F.col("next.by").eqNullSafe(F.col("offense"))
    value = F.when(F.col("next").isNull(), 0).otherwise(F.when(own, 1).otherwise(-1) * F.col("next.points"))
    return _timed(plays).withColumn("next", following).withColumn("value", value).drop("next")


def expected_points(plays: DataFrame) -> DataFrame:
    """``down, yardline, n_plays, expected_points``: the average points of the next score
    in the half, for each down at each yard line."""
    known = with_next_score(plays).where("down IS NOT NULL AND yardline IS NOT NULL")
    return known.groupBy("down", "yardline").agg(
        F.count(F.lit(1)).alias("n_plays"), F.avg("value").alias("expected_points")
    )


def points_added(plays: DataFrame) -> DataFrame:
    """``playid, offense, year, before, after, added``: by how much each play changed the
    points that its offense could expect.

    ``before`` is what the play's down and yard line are worth (``expected_points``).  After a
    score it is the score's points, else what the next play of the half is worth to this
    offense, or 0 at the half's end.  Plays without a down or a yard line have no row.
    """
    worth = expected_points(plays).select("down", "yardline", F.col("expected_points").alias("before"))
    # One short row per down and yard line, so plays needn't be shuffled to find theirs.
    known = _timed(plays).join(F.broadcast(worth), ["down", "yardline"])
    in_order = Window.partitionBy("game", half()).orderBy("quarter", F.desc("gameminutes"), F.desc("gameseconds"), "playid")
    following, own = F.lead("before").over(in_order), F.lead("offense").over(in_order).eqNullSafe(F.col("offense"))
    after = F.coalesce(_points().cast("double"), F.when(own, following).otherwise(-following), F.lit(0.0))
    return known.withColumn("after", after).select(
        "playid", "offense", "year", "before", "after", (F.col("after") - F.col("before")).alias("added")
    )

"""Per-game operators: the last play, the inferred result, and the field-goal view.

The last play is an aggregate (``max_by``) keyed by game, so each map task
reduces its plays to one candidate per game before the shuffle; a game with
very many lines costs no more than one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..schemas import PLAYS_COLUMNS

LAST_PLAY_COLUMNS = [
    "playid",
    "quarter",
    "gameminutes",
    "gameseconds",
    "offense",
    "defense",
    "hometeam",
    "offensescore",
    "defensescore",
    "playdesc",
]

# Columns in which copies of a play agree.
SAME_IN_COPIES = [c for c in PLAYS_COLUMNS if c != "playid"]


def is_candidate() -> Column:
    """A late-game play with a full clock and score: quarter 4 or 5 and
    non-NULL minutes, seconds and both scores."""
    return (
        F.col("quarter").isin(4, 5)
        & F.col("gameminutes").isNotNull()
        & F.col("gameseconds").isNotNull()
        & F.col("offensescore").isNotNull()
        & F.col("defensescore").isNotNull()
    )


def game_order() -> Column:
    """True game time of a play, as a value that grows as the game goes on."""
    # Highest quarter, then least time left, then highest play id as text.
    return F.struct(
        F.col("quarter"),
        F.lit(0) - F.col("gameminutes").cast("long"),
        F.lit(0) - F.col("gameseconds").cast("long"),
        F.col("playid"),
    )


def last_play_per_game(plays: DataFrame) -> DataFrame:
    """One row per game that has a candidate play: the candidate that comes
    last in true game time (ties go to the highest ``playid``)."""
    last = F.max_by(F.struct(*[F.col(c) for c in LAST_PLAY_COLUMNS]), game_order())
    return (
        plays.filter(is_candidate())
        .groupBy("game")
        .agg(last.alias("_last"))
        .select("game", *[F.col(f"_last.{c}").alias(c) for c in LAST_PLAY_COLUMNS])
    )


def game_results(last_plays: DataFrame, *more: str) -> DataFrame:
    """``game, winner, hometeamscore, awayteamscore`` from each last play, after any
    further columns named in ``more``.

    The higher score wins.  Level scores go to the offense, which gains 7 when
    the upper-cased text holds 'TOUCHDOWN', else 3; so a draw is never
    reported.  The offense's score is the home score when the offense is the
    home team, else the away score.
    """
    own = F.col("offensescore")
    other = F.col("defensescore")
    bonus = F.when(
        F.upper(F.col("playdesc")).contains(tx.TOUCHDOWN_WORD), F.lit(7)
    ).otherwise(F.lit(3))
    offense_final = F.when(own == other, F.try_add(own, bonus)).otherwise(own)
    winner = F.when(own >= other, F.col("offense")).otherwise(F.col("defense"))
    offense_home = F.col("offense") == F.col("hometeam")
    return last_plays.select(
        "game",
        *more,
        winner.alias("winner"),
        F.when(offense_home, offense_final).otherwise(other).cast("int").alias("hometeamscore"),
        F.when(offense_home, other).otherwise(offense_final).cast("int").alias("awayteamscore"),
    )


def attach_results(plays: DataFrame, results: DataFrame) -> DataFrame:
    """The 31-column plays table: every play of a game with a result, carrying
    that result.  Games without a last play are dropped whole."""
    return plays.join(results, "game", "inner").select(*PLAYS_COLUMNS)


def field_goals(plays: DataFrame) -> DataFrame:
    """Plays classified as field goals, all columns (extra points excluded)."""
    return plays.filter(F.col("playtype") == "FIELDGOAL")


def kicks(plays: DataFrame) -> DataFrame:
    """Plays classified as field goals or extra points, all columns."""
    return plays.filter(F.col("playtype").isin("FIELDGOAL", "EXTRAPOINT"))


def _content_hash() -> Column:
    return F.xxhash64(*SAME_IN_COPIES)


def repeated_hashes(plays: DataFrame) -> DataFrame:
    """``hash``: hashes that more than one play has, among them those of all copies."""
    return plays.groupBy(_content_hash().alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")


def distinct_plays(plays: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Each play once, with ``copies``, how often it is in ``plays``.

    Plays are copies when all columns but ``playid`` are equal, NULLs included; the
    smallest ``playid`` stands for all.  Copies are combined before the shuffle, so a play
    that was sent very often costs one row per task.

    With the ``repeated_hashes`` of the plays, which are sent to every executor, only plays
    with such a hash are compared and shuffled; the others stay where they are.
    """
    if repeated is not None:
        repeated = F.broadcast(repeated)
        once = plays.join(repeated, _content_hash() == F.col("hash"), "left_anti")
        once = once.select(*PLAYS_COLUMNS, F.lit(1).cast("long").alias("copies"))
        return once.unionByName(distinct_plays(plays.join(repeated, _content_hash() == F.col("hash"), "left_semi")))
    combined = plays.groupBy(*SAME_IN_COPIES).agg(F.min("playid").alias("playid"), F.count(F.lit(1)).alias("copies"))
    return combined.select(*PLAYS_COLUMNS, "copies")

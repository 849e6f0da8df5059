"""Scoring, standings and game reports built on the inferred results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ratio

TOUCHDOWN_PLAYS = ["RUN", "PASS", "SCRAMBLE"]


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


def _touchdowns(kind: str | None = None) -> Column:
    kinds = TOUCHDOWN_PLAYS if kind is None else [kind]
    return _count_if(F.col("playtype").isin(*kinds) & F.col("touchdown"))


def _kicker_points() -> Column:
    good = F.col("isgoalgood")
    return 3 * _count_if((F.col("playtype") == "FIELDGOAL") & good) + _count_if(
        (F.col("playtype") == "EXTRAPOINT") & good
    )


def _final_total() -> Column:
    return F.col("hometeamscore").cast("long") + F.col("awayteamscore").cast("long")


def _points(plays: DataFrame, keys: list[str], split_touchdowns: bool) -> DataFrame:
    # One partial aggregate per (keys, game, final score): each game counts its
    # final score once, while play counts add up across its rows.
    per_game = plays.groupBy(*keys, "game", "hometeamscore", "awayteamscore").agg(
        _touchdowns().alias("_td"),
        _touchdowns("RUN").alias("_run"),
        _touchdowns("PASS").alias("_pass"),
        _touchdowns("SCRAMBLE").alias("_scram"),
        _kicker_points().alias("_kick"),
    )
    sums = [
        F.sum(_final_total()).alias("totalpoints"),
        (6 * F.sum("_td")).alias("offtdpts"),
    ]
    if split_touchdowns:
        sums += [
            (6 * F.sum("_run")).alias("runtdpts"),
            (6 * F.sum("_pass")).alias("passtdpts"),
            (6 * F.sum("_scram")).alias("scramtdpts"),
        ]
    sums += [F.sum("_kick").alias("kickerpts"), F.count(F.lit(1)).alias("_games")]
    grouped = per_game.groupBy(*keys) if keys else per_game.groupBy()
    out = grouped.agg(*sums).filter(F.col("_games") > 0).drop("_games")
    return out


def points_by_source(plays: DataFrame) -> DataFrame:
    """``totalpoints, offtdpts, kickerpts``: final-score points of all games
    against 6 per offensive touchdown and 3 per good field goal plus 1 per
    good extra point.  No row when there are no plays."""
    return _points(plays, [], split_touchdowns=False)


def points_by_source_era(plays: DataFrame, before: int = 2010) -> DataFrame:
    """Points by source for seasons before ``before``, touchdowns split by
    run, pass and scramble."""
    return _points(plays.filter(F.col("year") < before), [], split_touchdowns=True).select(
        "totalpoints", "offtdpts", "runtdpts", "passtdpts", "scramtdpts", "kickerpts"
    )


def points_by_season(plays: DataFrame) -> DataFrame:
    """``year, totalpoints, offtdpts, kickerpts`` for each season value."""
    return _points(plays, ["year"], split_touchdowns=False).select(
        "year", "totalpoints", "offtdpts", "kickerpts"
    )


def score_reconciliation(plays: DataFrame) -> DataFrame:
    """``game, inferred_total, counted_total, difference``: the inferred
    final score of each game against the points its scoring plays imply."""
    counted = 6 * _touchdowns() + _kicker_points()
    return (
        plays.groupBy("game")
        .agg(F.max(_final_total()).alias("inferred_total"), counted.alias("counted_total"))
        .select(
            "game",
            "inferred_total",
            F.col("counted_total").cast("long").alias("counted_total"),
            (F.col("inferred_total") - F.col("counted_total")).cast("long").alias("difference"),
        )
    )


def _games(plays: DataFrame) -> DataFrame:
    # Per-game values are equal on all plays of a game, so they can be part of its key.  A
    # maximum of texts would make Spark sort all plays first.
    per_game = ["dateplayed", "hometeam", "awayteam", "winner", "hometeamscore", "awayteamscore"]
    return plays.groupBy("game", *per_game).agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.max(F.col("quarter") == 5).alias("_ot"),
        F.max("year").alias("season"),
    )


def game_summaries(plays: DataFrame) -> DataFrame:
    """One row per finished game: date, teams, winner, final score, number
    of plays, whether it went to overtime, and season."""
    return _games(plays).select(
        "game",
        "dateplayed",
        "hometeam",
        "awayteam",
        "winner",
        "hometeamscore",
        "awayteamscore",
        "n_plays",
        F.coalesce(F.col("_ot"), F.lit(False)).alias("overtime"),
        "season",
    )


def team_season_records(plays: DataFrame) -> DataFrame:
    """Standings per team and season: ``team, season, games, wins, losses,
    points_for, points_against``.  Each game counts once for each side."""
    games = _games(plays)
    sides = games.select(
        "season",
        "winner",
        F.explode(
            F.array(
                F.struct(
                    F.col("hometeam").alias("team"),
                    F.col("hometeamscore").alias("pf"),
                    F.col("awayteamscore").alias("pa"),
                ),
                F.struct(
                    F.col("awayteam").alias("team"),
                    F.col("awayteamscore").alias("pf"),
                    F.col("hometeamscore").alias("pa"),
                ),
            )
        ).alias("side"),
    ).select("season", "winner", "side.*")
    return (
        sides.groupBy("team", "season")
        .agg(
            F.count(F.lit(1)).alias("games"),
            _count_if(F.col("winner") == F.col("team")).alias("wins"),
            F.sum(F.col("pf").cast("long")).alias("points_for"),
            F.sum(F.col("pa").cast("long")).alias("points_against"),
        )
        .select(
            "team",
            "season",
            "games",
            "wins",
            (F.col("games") - F.col("wins")).alias("losses"),
            "points_for",
            "points_against",
        )
    )


def comeback_wins(plays: DataFrame) -> DataFrame:
    """Games won by the team that trailed when the fourth quarter began:
    ``game, season, trailing_team, deficit, winner``.

    The score entering the fourth quarter is read from the game's first
    fourth-quarter play with both scores (most time left, then lowest play
    id), chosen with a partial ``min_by`` aggregate; ``season`` is the
    largest season among all the game's plays.  Games level at that point,
    or without such a play, have no row."""
    in_q4 = (
        (F.col("quarter") == 4)
        & F.col("gameminutes").isNotNull()
        & F.col("offensescore").isNotNull()
        & F.col("defensescore").isNotNull()
    )
    # Plays outside the fourth quarter get no ordering key, so min_by skips them.
    order = F.when(
        in_q4,
        F.struct(
            F.lit(0) - F.col("gameminutes").cast("long"),
            F.lit(0) - F.coalesce(F.col("gameseconds"), F.lit(0)).cast("long"),
            F.col("playid"),
        ),
    )
    start = F.min_by(
        F.struct("offense", "defense", "hometeam", "awayteam", "offensescore", "defensescore"),
        order,
    )
    firsts = plays.groupBy("game").agg(
        start.alias("s"), F.max("winner").alias("winner"), F.max("year").alias("season")
    )
    home_is_offense = F.col("s.offense") == F.col("s.hometeam")
    home_score = F.when(home_is_offense, F.col("s.offensescore")).otherwise(F.col("s.defensescore"))
    away_score = F.when(home_is_offense, F.col("s.defensescore")).otherwise(F.col("s.offensescore"))
    trailing = F.when(home_score < away_score, F.col("s.hometeam")).when(
        away_score < home_score, F.col("s.awayteam")
    )
    deficit = F.abs(home_score.cast("long") - away_score.cast("long"))
    return (
        firsts.select("game", "season", trailing.alias("trailing_team"), deficit.alias("deficit"), "winner")
        .filter(F.col("winner") == F.col("trailing_team"))
    )


def home_field_advantage(plays: DataFrame) -> DataFrame:
    """``season, games, home_wins, home_win_rate, avg_home_margin``: how
    often the home team won its finished games in each season, and by how
    many points on average (home final score minus away final score)."""
    margin = F.col("hometeamscore").cast("double") - F.col("awayteamscore").cast("double")
    return (
        _games(plays)
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("games"),
            _count_if(F.col("winner") == F.col("hometeam")).alias("home_wins"),
            F.avg(margin).alias("avg_home_margin"),
        )
        .select(
            "season",
            "games",
            "home_wins",
            ratio(F.col("home_wins"), F.col("games")).alias("home_win_rate"),
            "avg_home_margin",
        )
    )


def penalty_rates(plays: DataFrame) -> DataFrame:
    """``offense, year, plays, penalties, penalty_rate``: plays with a
    penalty among all plays of each offense and season; plays without an
    offense code belong to no team.  By season, then highest rate."""
    return (
        plays.filter(F.col("offense").isNotNull() & (F.col("offense") != ""))
        .groupBy("offense", "year")
        .agg(F.count(F.lit(1)).alias("plays"), _count_if(F.col("penalty")).alias("penalties"))
        .withColumn("penalty_rate", ratio(F.col("penalties"), F.col("plays")))
        .orderBy("year", F.col("penalty_rate").desc(), "offense")
    )

"""Team strength ratings and a field-goal success model.

Plays are aggregated on Spark down to a table whose size is set by the number of
teams or of distinct distances, not by the number of plays, and only that summary
is solved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ..plans.workspace import work_dir
from .kicking import distance

MODEL_DISTANCES = (15, 70)
# Up to so many teams are solved at once, with a matrix of 128 MB at most; more are
# solved on Spark, step by step.
DENSE_TEAMS = 4000
# The steps end when what is left of the equations is this small, as a share of squares.
SOLVED = 1e-20

RATING_SCHEMA = StructType(
    [
        StructField("team", StringType(), True),
        StructField("rating", DoubleType(), True),
        StructField("games", LongType(), True),
    ]
)


def _distinct_games(plays: DataFrame) -> DataFrame:
    return (
        plays.filter(F.col("hometeam") != F.col("awayteam"))
        .select("game", "hometeam", "awayteam", "hometeamscore", "awayteamscore")
        .distinct()
    )


def _solve_on_spark(cells: DataFrame, rhs: DataFrame) -> DataFrame:
    """Solves the normal equations by conjugate gradients, with one row per team.

    ``cells`` is the matrix (i, j, v), ``rhs`` holds team, b and games.  Starting from
    zeros keeps the sum of each connected group at 0.  Every step is a join and an
    aggregate, written to the shared folder, so a lost executor repeats one step at most.
    """
    spark = rhs.sparkSession
    root = work_dir(spark, "ratings")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    cells = written(cells, "cells")
    now = written(rhs.select("team", "games", F.lit(0.0).alias("x"), F.col("b").alias("r"), F.col("b").alias("p")), "start")
    left = first = now.agg(F.sum(F.col("r") * F.col("r"))).first()[0]
    step = 0
    while left > SOLVED * first:
        turned = cells.join(now.select(F.col("team").alias("j"), "p"), "j").groupBy(F.col("i").alias("team"))
        now = written(now.join(turned.agg(F.sum(F.col("v") * F.col("p")).alias("ap")), "team"), f"step-{step}")
        size = left / now.agg(F.sum(F.col("p") * F.col("ap"))).first()[0]
        rest = F.col("r") - size * F.col("ap")
        before, left = left, now.agg(F.sum(rest * rest)).first()[0]
        now = now.select("team", "games", (F.col("x") + size * F.col("p")).alias("x"), rest.alias("r"), (rest + left / before * F.col("p")).alias("p"))
        step += 1
    return now.select("team", F.col("x").alias("rating"), "games")


def team_margin_ratings(plays: DataFrame, dense_teams: int = DENSE_TEAMS) -> DataFrame:
    """``team, rating, games``: least-squares ratings r minimising the sum
    over games of (home score - away score - (r_home - r_away))^2, with the
    ratings of each connected group of teams summing to 0.

    Spark sums the normal equations: every game adds to four cells of the
    team-by-team matrix and two cells of the right-hand side, so the data
    collected is one row per pair of teams that met.  The minimum-norm
    solution of that system is orthogonal to the indicator vector of every
    connected group, which is exactly the sum-to-zero condition.  Up to
    ``dense_teams`` teams it is found with one small matrix; for more, conjugate
    gradients on Spark lead to the same ratings.
    """
    spark = plays.sparkSession
    games = _distinct_games(plays).withColumn(
        "_margin", F.col("hometeamscore").cast("double") - F.col("awayteamscore").cast("double")
    )
    home, away = F.col("hometeam"), F.col("awayteam")
    cells = games.select(
        F.explode(
            F.array(
                F.struct(home.alias("i"), home.alias("j"), F.lit(1.0).alias("v")),
                F.struct(away.alias("i"), away.alias("j"), F.lit(1.0).alias("v")),
                F.struct(home.alias("i"), away.alias("j"), F.lit(-1.0).alias("v")),
                F.struct(away.alias("i"), home.alias("j"), F.lit(-1.0).alias("v")),
            )
        ).alias("c")
    ).groupBy("c.i", "c.j").agg(F.sum("c.v").alias("v"))
    rhs = games.select(
        F.explode(
            F.array(
                F.struct(home.alias("team"), F.col("_margin").alias("b")),
                F.struct(away.alias("team"), (-F.col("_margin")).alias("b")),
            )
        ).alias("r")
    ).groupBy("r.team").agg(F.sum("r.b").alias("b"), F.count(F.lit(1)).alias("games"))

    n_teams = rhs.count()
    if n_teams > dense_teams:
        return _solve_on_spark(cells, rhs)
    rhs_rows = rhs.collect()
    if not rhs_rows:
        return spark.createDataFrame([], RATING_SCHEMA)
    teams = sorted(r["team"] for r in rhs_rows)
    index = {t: k for k, t in enumerate(teams)}
    n = len(teams)
    gram = np.zeros((n, n))
    for r in cells.collect():
        gram[index[r["i"]], index[r["j"]]] = r["v"]
    b = np.zeros(n)
    games_of = {}
    for r in rhs_rows:
        b[index[r["team"]]] = r["b"]
        games_of[r["team"]] = int(r["games"])
    ratings = np.linalg.pinv(gram, rcond=1e-10, hermitian=True) @ b
    rows = [(t, float(ratings[index[t]]), games_of[t]) for t in teams]
    return spark.createDataFrame(rows, RATING_SCHEMA)


def fg_success_model(fgs: DataFrame) -> DataFrame:
    """``distance, p_make`` for every distance from 15 to 70 yards: the
    probability that a field goal is good, non-increasing with distance.

    Kicks are counted per distance on Spark, and a weighted antitonic
    (decreasing isotonic) regression of the make rate is fitted to those
    counts with Spark ML.  That fit is the maximum-likelihood make rate under
    the constraint that longer kicks are never easier, so its log loss is at
    most that of the constant rate.  Without a readable kick there are no rows.
    """
    spark = fgs.sparkSession
    per_distance = (
        fgs.select(distance().alias("d"), "isgoalgood")
        .filter(F.col("d").isNotNull())
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("isgoalgood")).alias("made"))
        .select(
            F.col("d").cast("double").alias("d"),
            (F.col("made") / F.col("n")).alias("rate"),
            F.col("n").cast("double").alias("w"),
        )
    )
    if per_distance.isEmpty():
        return spark.createDataFrame([], "distance int, p_make double")
    features = VectorAssembler(inputCols=["d"], outputCol="features")
    model = IsotonicRegression(
        isotonic=False, featuresCol="features", labelCol="rate", weightCol="w"
    ).fit(features.transform(per_distance))
    low, high = MODEL_DISTANCES
    grid = spark.range(low, high + 1).select(
        F.col("id").cast("int").alias("distance"), F.col("id").cast("double").alias("d")
    )
    return (
        model.transform(features.transform(grid))
        .select(
            "distance",
            F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("p_make"),
        )
    )


START_RATING, RATING_STEP, RATING_SCALE = 1500.0, 20.0, 400.0


def _replay_season(games: pa.Table) -> pa.Table:
    """Final rating and number of games of each team of one season."""
    ratings: dict[str, float] = {}
    played: dict[str, int] = {}
    rows = games.to_pylist()
    for g in sorted(rows, key=lambda g: (g["dateplayed"], g["game"])):
        home, away = (ratings.get(g[side], START_RATING) for side in ("hometeam", "awayteam"))
        expected = 1 / (1 + 10 ** ((away - home) / RATING_SCALE))
        change = RATING_STEP * (g["home_won"] - expected)
        ratings[g["hometeam"]], ratings[g["awayteam"]] = home + change, away - change
        for side in ("hometeam", "awayteam"):
            played[g[side]] = played.get(g[side], 0) + 1
    season = pa.array([rows[0]["season"]] * len(ratings), pa.int32())
    return pa.table([season, list(ratings), list(ratings.values()), list(played.values())], ["season", "team", "rating", "games"])


def team_season_elo(plays: DataFrame) -> DataFrame:
    """``season, team, rating, games``: each team's Elo rating at the end of each season.

    All teams start every season at 1500, so seasons are replayed side by side, each in one
    task that holds one small row per game.  A game counts once, in the latest season that
    its plays name (NULL if none does), if it has two teams and one of them won.
    """
    won = F.col("winner") == F.col("hometeam")
    games = (
        plays.where((F.col("hometeam") != F.col("awayteam")) & F.col("winner").isin(F.col("hometeam"), F.col("awayteam")))
        .groupBy("game", "dateplayed", "hometeam", "awayteam", won.cast("int").alias("home_won"))
        .agg(F.max("year").alias("season"))
    )
    return games.groupBy("season").applyInArrow(_replay_season, "season int, team string, rating double, games long")

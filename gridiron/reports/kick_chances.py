"""What kicks should have brought: kickers against average kickers, and pressure against
calmer moments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ratio
from ..operators.games import field_goals
from .kicking import distance, distance_band, is_clutch, is_pressure, made, margin

# Random redraws of the games behind an interval.  With so many, its ends are off by
# about a fiftieth of its width.
REDRAWS = 4000


def kicker_skill(plays: DataFrame) -> DataFrame:
    """``qb, team, kicks, made, expected, ratio``: field goals that each kicker of a team made,
    against what an average kicker makes from the same distances.

    ``plays`` hold each play once.  The chance of a distance never rises with distance and
    otherwise fits all kicks as well as possible (isotonic least squares).  Kicks without a
    kicker's name count for the chances only; those without a readable distance are left out.
    """
    kicks = (
        field_goals(plays)
        .select("qb", F.col("offense").alias("team"), distance().cast("double").alias("distance"), made().alias("good"))
        .where("distance IS NOT NULL")
        .groupBy("qb", "team", "distance")
        .agg(F.count(F.lit(1)).alias("kicks"), F.count_if("good").alias("made"))
    )
    # One row per distance, however many kicks there are.
    distances = kicks.groupBy("distance").agg(
        F.sum("kicks").cast("double").alias("kicks"), (F.sum("made") / F.sum("kicks")).alias("rate")
    )
    named = kicks.where("qb <> ''")
    if named.isEmpty():
        expected = named.withColumn("chance", F.lit(0.0))
    else:
        fit = IsotonicRegression(
            isotonic=False, featuresCol="distance", labelCol="rate", weightCol="kicks", predictionCol="chance"
        ).fit(distances)
        expected = fit.transform(named)
    totals = expected.groupBy("qb", "team").agg(
        F.sum("kicks").alias("kicks"), F.sum("made").alias("made"), F.sum(F.col("kicks") * F.col("chance")).alias("expected")
    )
    return totals.withColumn("ratio", ratio(F.col("made"), F.col("expected")))


def _situations() -> dict:
    return {
        "losing": margin() < 0,
        "winning": margin() > 0,
        "tied": margin() == 0,
        "clutch": is_clutch(),
        "pressure": is_pressure(),
    }


def _redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums the kicks of all games of a partition, as they are (draw 0) and redrawn.

    A game is redrawn a Poisson number of times, which for equal games adds up to a Poisson
    number too.  Its seed comes from its kicks, so a repeated task draws the same.
    """
    totals: dict[tuple[str, str], np.ndarray] = {}
    for batch in batches:
        for seed, games, kicks in zip(batch["seed"], batch["games"], batch["kicks"]):
            drawn = np.random.default_rng(seed % 2**64).poisson(games, REDRAWS)
            times = np.concatenate([[games], drawn])
            for kick in kicks:
                key = kick["situation"], kick["band"]
                counts = np.array([kick["inside"], kick["inside_made"], kick["outside"], kick["outside_made"]])
                totals[key] = totals.get(key, 0) + np.outer(times, counts)
    for (situation, band), counts in totals.items():
        rows = pd.DataFrame(counts, columns=["inside", "inside_made", "outside", "outside_made"])
        yield rows.assign(situation=situation, band=band, draw=np.arange(len(rows)))


def pressure_effect(plays: DataFrame) -> DataFrame:
    """``situation, kicks, made, expected, effect, low, high``: by how much the rate of good
    field goals in a situation differs from that of other kicks of like distance.

    ``plays`` hold each play once.  Kicks need a distance and both scores, and their distance
    band needs kicks outside the situation.  ``low`` and ``high`` hold the middle 95% of the
    effects found when whole games are redrawn at random, since kicks of one game are alike.
    Games with the same kicks are drawn together, so that work grows with different games.
    """
    inside, good = F.col("tag.inside"), F.coalesce("good", F.lit(False))
    tags = F.array(*[F.struct(F.lit(name).alias("situation"), F.coalesce(c, F.lit(False)).alias("inside")) for name, c in _situations().items()])
    per_game = (
        field_goals(plays)
        .where(margin().isNotNull())
        .select("game", distance_band().alias("band"), made().alias("good"), F.explode(tags).alias("tag"))
        .where("band IS NOT NULL")
        .groupBy("game", "tag.situation", "band")
        .agg(
            F.count_if(inside).alias("inside"),
            F.count_if(inside & good).alias("inside_made"),
            F.count_if(~inside).alias("outside"),
            F.count_if(~inside & good).alias("outside_made"),
        )
    )
    counts = ["inside", "inside_made", "outside", "outside_made"]
    # A game has at most one row per situation and band.
    kicks = F.sort_array(F.collect_list(F.struct("situation", "band", *counts))).alias("kicks")
    games = per_game.groupBy("game").agg(kicks).groupBy("kicks").agg(F.count(F.lit(1)).alias("games"))
    drawn = games.select(F.xxhash64("kicks").alias("seed"), "games", "kicks").mapInPandas(
        _redraw, "inside long, inside_made long, outside long, outside_made long, situation string, band string, draw int"
    )
    bands = drawn.groupBy("situation", "draw", "band").agg(*[F.sum(c).alias(c) for c in counts])
    like = F.sum(F.col("inside") * F.col("outside_made") / F.col("outside"))
    effects = (
        bands.where("inside > 0 AND outside > 0")
        .groupBy("situation", "draw")
        .agg(F.sum("inside").alias("kicks"), F.sum("inside_made").alias("made"), (like / F.sum("inside")).alias("expected"))
        .withColumn("effect", F.col("made") / F.col("kicks") - F.col("expected"))
    )
    real = {c: F.max(F.when(F.col("draw") == 0, F.col(c))).alias(c) for c in ("kicks", "made", "expected", "effect")}
    ends = F.percentile(F.when(F.col("draw") > 0, F.col("effect")), F.array(F.lit(0.025), F.lit(0.975))).alias("ends")
    return (
        effects.groupBy("situation")
        .agg(*real.values(), ends)
        .where("kicks IS NOT NULL")
        .select("situation", *real, F.get("ends", 0).alias("low"), F.get("ends", 1).alias("high"))
    )

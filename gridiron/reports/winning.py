"""How likely the team with the ball is to win, learned from past seasons."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .drives import clock

# Seasons from this one on are never learned from, so they can test the model.
FIRST_TEST_SEASON = 2010
MOST_MARGIN = 35
UNKNOWN_YARDLINE = 50


def _situation() -> dict[str, Column]:
    """What the model knows of a play, coarse enough for few different situations."""
    margin = F.col("offensescore").cast("long") - F.col("defensescore")
    return {
        "minutes": F.when(F.col("quarter") > 4, -1).otherwise(F.least(F.greatest(F.floor(clock() / 60), F.lit(0)), F.lit(60))),
        "margin": F.least(F.greatest(margin, F.lit(-MOST_MARGIN)), F.lit(MOST_MARGIN)),
        "field": F.floor(F.least(F.greatest(F.coalesce("yardline", F.lit(UNKNOWN_YARDLINE)), F.lit(0)), F.lit(100)) / 20),
        "down": F.least(F.greatest(F.col("down"), F.lit(1)), F.lit(4)),
        "at_home": F.coalesce((F.col("offense") == F.col("hometeam")).cast("long"), F.lit(0)),
    }


def _features() -> list[Column]:
    """Terms of the model: a lead counts the more the less time is left."""
    left = F.greatest(F.col("minutes"), F.lit(0))
    margin, overtime = F.col("margin"), (F.col("minutes") < 0).cast("double")
    lead = F.signum(margin.cast("double"))
    terms = [
        margin / 10,
        margin / F.sqrt(left + 1),
        margin / (left + 1),
        lead,
        lead / F.sqrt(left + 1),
        lead / (left + 1),
        lead * overtime,
        overtime,
        1 / (left + 1),
        F.col("at_home"),
        F.col("at_home") * left / 60,
        F.col("field") / 5,
        F.col("field") / 5 / (left + 1),
        F.col("down") - 2,
        (F.col("down") - 2) / (left + 1),
    ]
    return [t.cast("double") for t in terms]


def win_probability(plays: DataFrame) -> DataFrame:
    """``playid, p_win`` for every play with a full clock, both scores and a down.

    ``plays`` hold each play once.  A logistic regression is fitted with Spark ML to plays of
    seasons before 2010.  Plays are first counted per situation, so fitting works on a table
    of bounded size however many plays there are.  Plays in equal situations have equal
    probabilities; without any play to learn from, all have 0.5.
    """
    usable = plays.where(
        "quarter IS NOT NULL AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL"
        " AND offensescore IS NOT NULL AND defensescore IS NOT NULL AND down IS NOT NULL"
    )
    situation = _situation()
    won = F.coalesce((F.col("winner") == F.col("offense")).cast("double"), F.lit(0.0))
    past = usable.where(F.col("year") < FIRST_TEST_SEASON).select(*[c.alias(n) for n, c in situation.items()], won.alias("won"))
    counted = past.groupBy(*situation, "won").agg(F.count(F.lit(1)).cast("double").alias("n"))
    names = [f"x{k}" for k in range(len(_features()))]
    known = counted.select("won", "n", *[x.alias(n) for x, n in zip(_features(), names, strict=True)])
    scored = usable.select("playid", *[c.alias(n) for n, c in situation.items()])
    if known.isEmpty():
        return scored.select("playid", F.lit(0.5).alias("p_win"))
    model = LogisticRegression(featuresCol="x", labelCol="won", weightCol="n", regParam=1e-4, maxIter=50).fit(
        VectorAssembler(inputCols=names, outputCol="x").transform(known)
    )
    total = sum((x * float(w) for x, w in zip(_features(), model.coefficients, strict=True)), F.lit(float(model.intercept)))
    return scored.select("playid", (1 / (1 + F.exp(-total))).alias("p_win"))

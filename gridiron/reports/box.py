"""Box scores: what each team did in each game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import extract

# The first gain that a description states: yards, or none.
GAIN = r"for (?:(-?[0-9]{1,3}) yard|no gain)"
# Plays on third down that try to convert it, besides runs with a gain.
THIRD_DOWN_TYPES = ["PASS", "SACK", "SCRAMBLE", "INTERCEPTION"]
COUNTED = ["rush_yards", "pass_yards", "sack_yards", "total_yards", "interceptions", "third_downs", "third_conversions"]


def gain() -> Column:
    """Yards gained as the description first states them: 0 for no gain, NULL if it
    states none."""
    text = F.col("playdesc")
    yards = extract(text, GAIN)
    return F.when(extract(text, GAIN, 0) != "", F.when(yards == "", 0).otherwise(yards.try_cast("int")))


def box_scores(plays: DataFrame) -> DataFrame:
    """``game, team, points, rush_yards, pass_yards, sack_yards, total_yards, interceptions,
    third_downs, third_conversions`` for both teams of every game, from plays without copies.

    Plays that were called off ('No Play') don't count; a team without any other has zeros.
    """
    kind, gained = F.col("playtype"), F.col("gain")
    complete = ~F.col("incomplete")
    tries = (F.col("down") == 3) & (kind.isin(THIRD_DOWN_TYPES) | ((kind == "RUN") & gained.isNotNull()))
    converts = tries & (kind != "INTERCEPTION") & complete & ((gained >= F.col("yardstogo")) | F.col("touchdown"))

    def yards(condition: Column) -> Column:
        return F.sum(F.when(condition, gained))

    counts = {
        "rush_yards": yards(kind.isin("RUN", "SCRAMBLE")),
        "pass_yards": yards((kind == "PASS") & complete),
        "sack_yards": yards(kind == "SACK"),
        "interceptions": F.count_if(kind == "INTERCEPTION"),
        "third_downs": F.count_if(tries),
        "third_conversions": F.count_if(converts),
    }
    # A called-off play keeps its game, so a game of such plays only has its rows too.
    counted = ~F.coalesce(F.col("playdesc").contains("No Play"), F.lit(False))
    game = ["game", "hometeam", "awayteam", "hometeamscore", "awayteamscore"]
    by_offense = (
        plays.withColumn("gain", gain())
        .groupBy(*game, F.when(counted, F.col("offense")).alias("offense"))
        .agg(*[c.alias(name) for name, c in counts.items()])
    )
    teams = F.array(
        F.struct(F.col("hometeam").alias("team"), F.col("hometeamscore").alias("points")),
        F.struct(F.col("awayteam").alias("team"), F.col("awayteamscore").alias("points")),
    )
    sides = F.when(F.col("hometeam") == F.col("awayteam"), F.slice(teams, 1, 1)).otherwise(teams)
    own = F.col("side.team") == F.col("offense")
    summed = by_offense.withColumn("side", F.explode(sides)).groupBy("game", "side.team", "side.points")
    totals = summed.agg(*[F.coalesce(F.sum(F.when(own, F.col(c))), F.lit(0)).alias(c) for c in counts])
    total = F.col("rush_yards") + F.col("pass_yards") + F.col("sack_yards")
    return totals.withColumn("total_yards", total).select("game", "team", "points", *COUNTED)

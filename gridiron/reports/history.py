"""How reported results changed as deliveries came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.games import LAST_PLAY_COLUMNS, game_order, game_results, is_candidate

RESULT = ["winner", "hometeamscore", "awayteamscore"]


def result_history(kept: DataFrame) -> DataFrame:
    """``game, valid_from, valid_to, winner, hometeamscore, awayteamscore``: each result
    that a game had, with the time span in which it stood.

    ``kept`` are the usable lines with ``playid`` and ``file_time``.  A result holds from
    the delivery that brought it until one that changed it; ``valid_to`` is NULL for the
    latest.  Deliveries that leave the result as it was add no row.

    Each delivery's last play of a game is combined before the shuffle, so the windows below
    see one row per game and delivery.
    """
    play = F.struct(game_order().alias("order"), F.struct(*LAST_PLAY_COLUMNS).alias("play"))
    delivered = kept.where(is_candidate()).groupBy("game", "file_time").agg(F.max(play).alias("latest"))
    by_time = Window.partitionBy("game").orderBy("file_time")
    # The last play among all lines delivered so far.
    so_far = delivered.withColumn("latest", F.max("latest").over(by_time)).select("game", "file_time", "latest.play.*")
    results = game_results(so_far, "file_time")
    result = F.struct(*RESULT)
    first = F.row_number().over(by_time) == 1
    changes = results.withColumn("changed", first | ~result.eqNullSafe(F.lag(result).over(by_time))).where("changed")
    return changes.select(
        "game", F.col("file_time").alias("valid_from"), F.lead("file_time").over(by_time).alias("valid_to"), *RESULT
    )

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage


def _smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest node of u and all its neighbours; the
    minimum is combined before the shuffle, so hubs cost no more than others."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for
    every node of ``links`` (``a``, ``b``) that is not itself the smallest.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then itself and its smaller neighbours.
    That takes about log(n) rounds also for long chains.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    now = stage(links.select(high.alias("u"), low.alias("v")).where("u <> v").distinct(), "links")
    state = None
    while True:
        both = now.union(now.select("v", "u"))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _smallest(large.where("u <> v").distinct())
        linked = small.select(F.col("v").alias("u"), "m").union(small.select("u", "m"))
        now = stage(linked.where("u <> m").select("u", F.col("m").alias("v")).distinct(), "links")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))

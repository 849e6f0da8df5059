"""Shards of near-equal bytes through a fixed number of virtual slots.

Records are hashed into a few thousand slots.  Only the slots' byte counts are
used to deal slots to shards, so the deal is a small table whatever the size of
the corpus.  The table is versioned: after the corpus or the number of shards
changes, an edited version moves as few slots as it takes to level the shards,
and records of all other slots stay where they are.  Everything is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

SLOTS = 4096
# Bytes that a record takes besides its text.
RECORD_BYTES = 8


def hash_to_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of each record.

    A null text has no bytes.  The slot depends on id and text, so records that
    share an id (or have none) spread over slots; rows repeated in full share
    one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def _deal(slots: Column, loads: Column) -> Column:
    """Gives each slot, largest first, to the shard with the fewest bytes."""

    def step(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int")
        return F.struct(
            F.transform(
                state["loads"], lambda x, i: F.when(i + 1 == least, x + slot["bytes"]).otherwise(x)
            ).alias("loads"),
            F.array_append(state["shards"], least - 1).alias("shards"),
        )

    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("shards"))
    return F.aggregate(slots, start, step, lambda state: state["shards"])


def slot_map(
    records: DataFrame, shards: int, previous: DataFrame | None = None, slots: int = SLOTS
) -> DataFrame:
    """The next version of the map: ``version``, ``virtual_slot``, ``shard``, ``bytes``.

    Without ``previous`` all slots are dealt anew, as version 0.  With it, a slot
    keeps its shard while that shard's slots, largest first, fit into an equal
    share of all bytes; only the others are dealt again.
    """
    spark = records.sparkSession
    filled = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    every = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    sizes = every.join(filled, "virtual_slot", "left").withColumn("bytes", F.coalesce("bytes", F.lit(0)))
    if previous is None:
        held = sizes.withColumns({"shard": F.lit(None).cast("int"), "version": F.lit(0)})
    else:
        old = previous.select("virtual_slot", "shard", (F.col("version") + 1).alias("version"))
        held = sizes.join(old, "virtual_slot")
        fair = F.sum("bytes").over(Window.partitionBy("version")) / shards
        in_order = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
        stays = (F.col("shard") < shards) & (F.sum("bytes").over(in_order) <= fair)
        held = held.withColumn("stays", stays & (F.col("bytes") <= fair)).withColumn(
            "shard", F.when(F.col("stays"), F.col("shard"))
        )
    # One row with a fixed number of slots, however large the corpus is.
    slot = F.struct((-F.col("bytes")).alias("rank"), "virtual_slot", "bytes")
    all_slots = held.groupBy("version").agg(
        F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), slot))).alias("free"),
        F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("virtual_slot", "bytes", "shard"))).alias("kept"),
    )
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate(
            F.filter("kept", lambda k: k["shard"] == s), F.lit(0).cast("long"), lambda t, k: t + k["bytes"]
        ),
    )
    dealt = all_slots.withColumn("shards", _deal(F.col("free"), loads)).select(
        "version",
        F.explode(
            F.concat(
                "kept",
                F.transform(
                    "free",
                    lambda f, i: F.struct(
                        f["virtual_slot"].alias("virtual_slot"),
                        f["bytes"].alias("bytes"),
                        F.get("shards", i).alias("shard"),
                    ),
                ),
            )
        ).alias("s"),
    )
    return dealt.select("version", "s.virtual_slot", "s.shard", "s.bytes")


def assign(records: DataFrame, slot_shards: DataFrame) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's place in its shard from 0 on.

    Places run through a shard's virtual slots in order; only the records of one
    virtual slot are ever sorted together.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.join(slot_shards, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (
        records.withColumn("place", place)
        .join(starts, "virtual_slot")
        .withColumn("slot", (F.col("start") + F.col("place") - 1).cast("long"))
        .drop("start", "place")
    )


def shard_documents(docs: DataFrame, shards: int, previous: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The records of ``docs`` with their shard, and the stored map that placed
    them, to be passed as ``previous`` next time."""
    records = stage(hash_to_slots(docs), "records")
    placed_by = stage(slot_map(records, shards, previous), "slot-map")
    return assign(records, placed_by), placed_by

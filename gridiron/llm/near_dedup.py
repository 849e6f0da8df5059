"""Near-duplicate documents by MinHash bands and sequential Bayesian checks.

Documents are linked when their sets of word shingles overlap enough.  Each set
has a signature of minimum hashes; documents that agree in a band of it become
candidates.  A candidate pair's signatures are compared batch by batch, and the
pair is dropped once the chance that it is similar enough, given the matches so
far, falls below MISS.  What is left is confirmed on the full sets.

Large groups stay cheap: equal sets count once; each band bucket first compares
its members with its smallest one only; and afterwards only members which are
still in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .staging import stage
from .words import SPACED, Words, find_words, mix, slices

# 24 bands of 4: a pair with similarity 0.8 shares none with a chance of 3e-6.
BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
BATCH = 16
MISS = 1e-6
# Bucket members that are compared with as many others in one task.
BLOCK = 1024
_FACTORS = np.random.RandomState(11).randint(0, 2**63, HASHES).astype(np.uint64) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and name of every distinct shingle, in order of both.  A text
    with fewer than ``size`` words has one shingle, all its words."""
    names = words.grams(size)
    text = words.text_of_word()
    full = np.flatnonzero(words.room()[: len(names)] >= size)
    found = [(text[full], names[full])]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            found.append((short, words.grams(n)[words.first[short]]))
    text, names = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((names, text))
    text, names = text[order], names[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (names[1:] != names[:-1])
    return text[new], names[new]


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Size, two hashes and the signature of each document's shingle set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, names = shingle_sets(find_words(batch.column("text"), SPACED, lower=True), size)
            n = np.bincount(text, minlength=batch.num_rows)
            has, sums, least = np.flatnonzero(n), np.zeros((2, batch.num_rows), np.uint64), np.zeros((batch.num_rows, HASHES), "<u4")
            if len(has):
                start = (np.cumsum(n) - n)[has]
                sums[0, has] = np.add.reduceat(names, start)
                sums[1, has] = np.add.reduceat(mix(names), start)
                for k, factor in enumerate(_FACTORS):
                    least[has, k] = np.minimum.reduceat(names * factor, start) >> np.uint64(32)
            columns = [batch.column("id"), batch.column("has_id"), pa.array(n, pa.int64()), *(pa.array(x.view(np.int64)) for x in sums)]
            signatures = pa.array([row.tobytes() for row in least], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, signatures], ["id", "has_id", "n", "set_a", "set_b", "signature"])

    return docs.mapInArrow(profile, "id long, has_id boolean, n long, set_a long, set_b long, signature binary")


def _bands(nodes: DataFrame) -> DataFrame:
    """One row per node and band: ``bucket``, a name of the band and its values."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("signature")).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            band = np.broadcast_to(np.arange(BANDS), values.shape[:2])
            bucket = band.astype(np.uint64)
            for k in range(BAND_ROWS):
                bucket = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
            ids = np.repeat(np.asarray(batch.column("node")), BANDS)
            columns = [bucket.ravel().view(np.int64), band.ravel(), ids]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "band", "node"])

    return nodes.select("node", "signature").mapInArrow(cut, "bucket long, band long, node long")


def _matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u4").reshape(-1, HASHES)


def fewest_matches(similarity: float, miss: float = MISS) -> list[int]:
    """For 1, 2, ... batches: the fewest matches with which the similarity may,
    with a chance of ``miss`` or more, still reach the threshold.  Every
    similarity is held equally likely beforehand."""
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def _plausible(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Indexes of the rows whose signatures stay plausible through all batches."""
    at, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for k, needed in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (left[at, part] == right[at, part]).sum(axis=1)
        on = matches >= needed
        at, matches = at[on], matches[on]
    return at


def _check_signatures(pairs: DataFrame, nodes: DataFrame, least: list[int]) -> DataFrame:
    """The pairs (a, b) whose signatures don't rule them out."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = _matrix(batch.column("sa")), _matrix(batch.column("sb"))
            yield batch.select(["a", "b"]).take(pa.array(_plausible(left, right, least)))

    sides = [nodes.select(F.col("node").alias(x), F.col("signature").alias(f"s{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "sa", "sb").mapInArrow(check, "a long, b long")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(x) + len(y) - common)


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "ta"), "tb"):
            sets = []
            for side in ("ta", "tb"):
                text, names = shingle_sets(find_words(batch.column(side), SPACED, lower=True), size)
                sets.append(np.split(names, np.searchsorted(text, np.arange(1, batch.num_rows))))
            same = [k for k, (x, y) in enumerate(zip(*sets, strict=True)) if _similar(x, y, percent)]
            yield batch.select(["a", "b"]).take(pa.array(same, pa.int64()))

    sides = [texts.select(F.col("node").alias(x), F.col("text").alias(f"t{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "ta", "tb").mapInArrow(confirm, "a long, b long")


def _links_between_components(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int, least: list[int]
) -> DataFrame:
    """Links (a, b) between nodes of one bucket that are in different components.

    ``members``: bucket, band, node, component.  Nodes outside a bucket's largest
    component are compared with the whole bucket, in blocks of bounded size.  A
    block returns only links that join components not yet joined in it.
    """
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("k"))
    mixed = parts.groupBy("bucket").agg(F.sum("k").alias("n"), F.max(F.struct("k", "component")).alias("top"))
    mixed = mixed.where(F.col("n") > F.col("top")["k"])
    held = members.join(mixed, "bucket").join(nodes, "node").join(texts, "node")
    outer = F.col("component") != F.col("top")["component"]
    wide, tall = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("top")["k"]) / BLOCK)
    held = held.withColumns({"outer": outer, "wide": wide, "tall": tall})
    column, row = (F.pmod(F.xxhash64("node"), side) for side in ("wide", "tall"))
    every_row, every_column = (F.explode(F.sequence(F.lit(0), F.col(side) - 1)) for side in ("tall", "wide"))
    kept = ["bucket", "band", "node", "component", "outer", "signature", "text"]
    blocks = held.select(*kept, F.lit(False).alias("asks"), column.alias("x"), every_row.alias("y")).union(
        held.where("outer").select(*kept, F.lit(True), every_column, row)
    )

    def compare(group: pa.Table) -> pa.Table:
        asks, node, component, outer = (group.column(c).to_numpy() for c in ("asks", "node", "component", "outer"))
        signature, band = _matrix(group.column("signature")), group.column("band")[0].as_py()
        text, names = shingle_sets(find_words(group.column("text"), SPACED, lower=True), size)
        sets = np.split(names, np.searchsorted(text, np.arange(1, len(node))))
        joined: dict[int, int] = {}

        def root(c: int) -> int:
            while c in joined:
                c = joined[c]
            return c

        other, links = np.flatnonzero(~asks), []
        for u in np.flatnonzero(asks):
            # Two nodes that both ask meet twice; the smaller one compares them.
            v = other[(component[other] != component[u]) & (~outer[other] | (node[other] > node[u]))]
            v = v[_plausible(np.broadcast_to(signature[u], (len(v), HASHES)), signature[v], least)]
            same = signature[v] == signature[u]
            # A pair that shares several bands is compared in the first of them.
            v, same = (x[same.reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1) == band] for x in (v, same))
            for k in v[np.argsort(-same.sum(axis=1), kind="stable")]:
                here, there = root(component[u]), root(component[k])
                if here != there and _similar(sets[u], sets[k], percent):
                    joined[here] = there
                    links.append((node[u], node[k]))
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return blocks.groupBy("bucket", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are linked if their shingle sets have ``percent`` of their union in
    common; a component's id is its smallest doc_id, and that document is kept.
    Words end at white space, and A-Z counts as a-z.  A text without words is
    linked with nothing and kept.  Rows that share a doc_id count as one document;
    rows without one are linked by text, and kept only if nothing else in their
    component has an id.
    """
    # Rows without an id take the hash of their text, so equal ones are one document.
    known = F.col("doc_id").cast("long")
    texts = docs.select(F.coalesce(known, F.xxhash64(F.lit("no id"), "text")).alias("id"), "text", known.isNotNull().alias("has_id"))
    profiles = stage(_profiles(texts, shingle_words), "shingle-profiles")
    least = fewest_matches(percent / 100)

    # Equal sets count once, under their smallest id.
    sets = profiles.where("n > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("node"))
    own = F.when(F.col("id") == F.col("node"), F.col("signature")).alias("signature")
    copies = profiles.where("n > 0").join(sets, ["set_a", "set_b"]).select("set_a", "set_b", "id", "node", own)
    copies = stage(copies.distinct(), "shingle-nodes")
    nodes = copies.where("signature IS NOT NULL").select("node", "signature")
    bands = _bands(nodes)
    shared = bands.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = stage(bands.join(shared, "bucket").select("bucket", "band", "node", "first"), "bands")

    wanted = members.select(F.col("node").alias("id")).distinct()
    some = texts.join(wanted, "id").select(F.col("id").alias("node"), "text").distinct()
    some = stage(some, "candidate-texts")
    to_first = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = stage(_confirm(_check_signatures(to_first, nodes, least), some, shingle_words, percent), "links")

    found = connected_components(links)
    own = F.coalesce("component", "node")
    placed = members.select("bucket", "band", "node").join(found, "node", "left").withColumn("component", own)
    more = _links_between_components(placed, nodes, some, shingle_words, percent, least)
    same_id = copies.where("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.union(more).union(same_id))

    placed = profiles.select("id", "n", "has_id").join(found.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    # Components with rows that have no id are named anew, after their smallest real one.
    mixed = placed.where(~F.col("has_id")).select("component").distinct()
    real = placed.where("has_id").select("component", F.col("id").alias("real"))
    named = mixed.join(real, "component", "left").groupBy("component").agg(F.min("real").alias("real"), F.lit(True).alias("mixed"))
    name = F.when(F.col("mixed"), F.col("real")).otherwise(F.col("component"))
    alone = name.isNull() & (F.col("id") == F.col("component"))
    return placed.join(named, "component", "left").select(
        F.when(F.col("has_id"), F.col("id")).alias("doc_id"),
        F.col("n").alias("n_shingles"),
        name.alias("component_id"),
        F.when(F.col("has_id"), F.col("id") == name).otherwise(alone).alias("kept"),
    )

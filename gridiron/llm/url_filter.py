"""Exact block lists for URLs, held as a cascade of Bloom filters.

The first filter encodes the listed keys.  Some other keys of the corpus pass it
by chance; the second filter encodes exactly those, the third the listed keys
that pass the second, and so on until nothing passes wrongly.  Because the
cascade is built over every key that the corpus holds, its answer is exact for
all of them, and URLs are judged in one pass without a join.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import schema_of, stage
from .words import mix

# Keys are split by hash into segments of about this many, each with a cascade.
SEGMENT_KEYS = 1 << 16
# Segments that one pass over the URLs holds in memory: some 50 MB at most.
SEGMENTS_PER_PASS = 256


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for a null or a text without ``://``."""
    whole = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(whole, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(whole, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def _bits(a: np.ndarray, b: np.ndarray, level: int, size: int) -> list[np.ndarray]:
    """The bits of a level that each key sets: several on the first, one after."""
    probes = 7 if level == 0 else 1
    step = b | np.uint64(1)
    return [mix(a + step * np.uint64(level * 7 + i + 1)) % np.uint64(size) for i in range(probes)]


def _passes(filter_bytes: np.ndarray, a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    found = np.ones(len(a), bool)
    for at in _bits(a, b, level, 8 * len(filter_bytes)):
        found &= (filter_bytes[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def _build_levels(listed: np.ndarray, others: np.ndarray) -> list[bytes]:
    """Both arrays hold a row of two hashes per key, and share no row."""
    levels: list[bytes] = []
    inside, outside = listed, others
    while len(inside):
        size = (len(inside) * (10 if not levels else 2) + 71) // 8
        on = np.zeros(8 * size, np.uint8)
        for at in _bits(inside[:, 0], inside[:, 1], len(levels), 8 * size):
            on[at] = 1
        packed = np.packbits(on, bitorder="little")
        passed = outside[_passes(packed, outside[:, 0], outside[:, 1], len(levels))]
        levels.append(packed.tobytes())
        inside, outside = passed, inside
    return levels


def _member(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A key is listed if the first level that stops it is an even one (counted
    from 1), or if none stops it and the number of levels is odd."""
    answer = np.full(len(a), len(levels) % 2 == 1)
    left = np.arange(len(a))
    for k, level in enumerate(levels):
        on = _passes(level, a[left], b[left], k)
        answer[left[~on]] = k % 2 == 1
        left = left[on]
    return answer


def build_cascade(keys: DataFrame, listed: DataFrame) -> tuple[DataFrame, int]:
    """The cascade over ``key`` of both tables, one row per segment with a listed
    key, and the number of segments.  Repeated and null keys are harmless."""
    a, b = _hashes(F.col("key"))
    known = (
        keys.select("key", F.lit(False).alias("on"))
        .union(listed.select("key", F.lit(True)))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max("on").alias("on"))
        .select(a.alias("a"), b.alias("b"), "on")
    )
    known = stage(known, "url-keys")
    segments = max(1, -(-known.count() // SEGMENT_KEYS))

    def build(group: pa.Table) -> pa.Table:
        pairs = np.column_stack([group.column(c).to_numpy().astype(np.uint64) for c in ("a", "b")])
        on = group.column("on").to_numpy()
        levels = _build_levels(pairs[on], pairs[~on])
        return pa.table({"segment": pa.array([group.column("segment")[0].as_py()], pa.int64()), "levels": pa.array([levels], pa.list_(pa.binary()))})

    by_segment = known.withColumn("segment", F.pmod("a", F.lit(segments))).groupBy("segment")
    cascade = by_segment.applyInArrow(build, "segment long, levels array<binary>")
    return stage(cascade.where(F.size("levels") > 0), "url-cascade"), segments


def mark_listed(rows: DataFrame, key: str, cascade: DataFrame, segments: int) -> DataFrame:
    """Adds ``listed``: whether the column ``key`` is on the list.

    ``rows`` may hold only keys that the cascade was built over.  Segments are
    loaded in groups of bounded size; with more than one group, each pass judges
    the rows whose keys belong to its group.
    """
    a, b = _hashes(F.col(key))
    hashed = rows.withColumns({"_a": a, "_b": b})
    schema = schema_of(rows).add("listed", "boolean")
    parts = []
    for first in range(0, segments, SEGMENTS_PER_PASS):
        here = F.col("segment").between(first, first + SEGMENTS_PER_PASS - 1)
        loaded = rows.sparkSession.sparkContext.broadcast(
            {r["segment"]: [bytes(x) for x in r["levels"]] for r in cascade.where(here).toLocalIterator()}
        )

        def judge(batches: Iterator[pa.RecordBatch], loaded=loaded) -> Iterator[pa.RecordBatch]:
            held = {k: [np.frombuffer(x, np.uint8) for x in v] for k, v in loaded.value.items()}
            for batch in batches:
                ha, hb = (batch.column(c).to_numpy().astype(np.uint64) for c in ("_a", "_b"))
                segment = np.mod(ha.view(np.int64), segments)
                listed = np.zeros(len(ha), bool)
                for s in np.intersect1d(segment, list(held)):
                    at = np.flatnonzero(segment == s)
                    listed[at] = _member(held[s], ha[at], hb[at])
                kept = [batch.column(i) for i in range(batch.num_columns - 2)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(listed)], [*batch.schema.names[:-2], "listed"])

        mine = F.pmod("_a", F.lit(segments)).between(first, first + SEGMENTS_PER_PASS - 1)
        parts.append(hashed.where(mine).mapInArrow(judge, schema))
    return reduce(DataFrame.union, parts)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    The longest rule that fits decides; where none fits, hosts in ``listed``
    (column ``key``) are blocked and all others allowed.  Rows with a null url
    have an empty host, which no list holds.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    cascade, segments = build_cascade(split.select(F.col("host").alias("key")), listed)
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    marked = mark_listed(split, "host", cascade, segments).withColumn("_rule", rule)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return marked.select(
        "page_id",
        "host",
        "path",
        F.col("_rule")["name"].alias("rule"),
        F.coalesce(F.col("_rule")["verdict"], by_list).alias("verdict"),
    )

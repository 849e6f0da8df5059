"""Finds passages of benchmark items in documents, by winnowing.

Both sides take the hash of every run of GRAM words and keep the smallest one in
each stretch of GUARD of them.  Two texts that share WINDOW words in a row then
always share a kept hash, so a document is compared with the benchmark only
where a kept hash of its own is known; there the hit is extended to whole
windows.  Documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from .staging import schema_of, stage
from .words import ALPHANUMERIC, Words, find_words, slices

WINDOW = 10
GRAM = 5
# GRAM + GUARD - 1 == WINDOW: each window holds GUARD runs, one of them kept.
GUARD = WINDOW - GRAM + 1
# Benchmark text that is compared in one pass; a larger benchmark takes more passes.
PASS_BYTES = 64 << 20


class _Names:
    """A set of 64-bit names with a quick test for absence."""

    def __init__(self, names: np.ndarray):
        self.names = np.unique(names)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.names >> np.uint64(42)] = True

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``names`` that are in the set, and their index there."""
        at = np.flatnonzero(self.seen[names >> np.uint64(42)])
        k = np.searchsorted(self.names, names[at])
        k[k == len(self.names)] = 0
        same = self.names[k] == names[at] if len(self.names) else np.zeros(0, bool)
        return at[same], k[same]


def kept_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and names of the runs that winnowing keeps: the last smallest
    of each GUARD runs in a row within one text."""
    runs = words.grams(GRAM)
    n = len(runs) - GUARD + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    best = np.arange(n) + GUARD - 1
    least = runs[best].copy()
    for back in range(GUARD - 2, -1, -1):
        smaller = runs[back : back + n] < least
        least = np.where(smaller, runs[back : back + n], least)
        best = np.where(smaller, np.arange(n) + back, best)
    best = np.unique(best[words.room()[:n] >= WINDOW])
    return best, runs[best]


@dataclass
class _Length:
    """All item windows of one length."""

    size: int
    names: _Names
    checks: np.ndarray  # a second name of each
    holders: np.ndarray  # index of the set of items that hold each


class Benchmark:
    """Windows of the items, ready to be looked up."""

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        self.kept = _Names(kept_runs(words)[1])
        self.sets: list[frozenset] = []
        known: dict[frozenset, int] = {}
        self.lengths: list[_Length] = []
        item, room, counts = words.text_of_word(), words.room(), words.counts
        for size in range(1, WINDOW + 1):
            names, checks = words.grams(size), words.grams(size, check=True)
            n = len(names)
            whole = counts[item[:n]] == size if size < WINDOW else np.ones(n, bool)
            at = np.flatnonzero((room[:n] >= size) & whole)
            if not len(at):
                continue
            order = at[np.argsort(names[at], kind="stable")]
            names, first = np.unique(names[order], return_index=True)
            holders = []
            for group in np.split(order, first[1:]):
                held = frozenset(ids[k] for k in item[group] if ids[k] is not None)
                if held not in known:
                    known[held] = len(self.sets)
                    self.sets.append(held)
                holders.append(known[held])
            self.lengths.append(_Length(size, _Names(names), checks[order[first]], np.array(holders)))

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """Words of each text, a mark for each word that is hit, and the items
        found in each text."""
        words = find_words(texts, ALPHANUMERIC, lower=True)
        text, room = words.text_of_word(), words.room()
        cover = np.zeros(len(text) + 1, np.int32)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for length in self.lengths:
            names = words.grams(length.size)
            if length.size == WINDOW:
                # A hit of a kept run extends to the windows around it.
                at, runs = kept_runs(words)
                at = at[self.kept.find(runs)[0]]
                at = np.unique((at[:, None] - np.arange(GUARD)).ravel())
                at = at[(at >= 0) & (at < len(names))]
            else:
                at = np.arange(len(names))
            at = at[room[at] >= length.size]
            hit, k = length.names.find(names[at])
            at = at[hit]
            if len(at):
                same = words.grams(length.size, check=True)[at] == length.checks[k]
                at, k = at[same], k[same]
            np.add.at(cover, at, 1)
            np.add.at(cover, at + length.size, -1)
            found.append((text[at], length.holders[k]))
        items: list[set[str]] = [set() for _ in range(len(words.counts))]
        for texts_hit, holders in found:
            pairs = np.unique(np.column_stack([texts_hit, holders]), axis=0)
            for t, h in pairs:
                items[t] |= self.sets[h]
        return words.counts, np.cumsum(cover[:-1]) > 0, [sorted(x) for x in items]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark window) and ``found_items`` (items with such windows, in order).

    A window is WINDOW words in a row of an item, or a shorter item as a whole.
    Rows are judged one by one: repeated rows and ids stay, and a null or empty
    text has no words.  An item without an id marks words but is not listed.
    Columns of ``docs`` that have the name of an added column are replaced;
    ``keep_text=False`` leaves the text out.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where(F.col("text").isNotNull())
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    added = ("n_words", "n_hit", "found_items", "_hits")
    out = docs.drop(*added)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        part = Benchmark([r["id"] for r in rows], [r["text"] for r in rows])
        out = _scan(stage(out, "decontaminate") if k else out, part, keep_text or k < passes - 1)
    return out.drop("_hits")


def _scan(docs: DataFrame, part: Benchmark, keep_text: bool) -> DataFrame:
    """Adds what ``part`` finds to what earlier parts have found."""
    loaded = docs.sparkSession.sparkContext.broadcast(part)
    again = "_hits" in docs.columns
    kept = docs.drop("n_words", "n_hit", "found_items", "_hits", *[] if keep_text else ["text"])
    names = kept.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, hit, items = loaded.value.scan(batch.column("text"))
            hits = np.split(hit, np.cumsum(counts)[:-1])
            if again:
                before = batch.column("_hits").to_pylist()
                hits = [a | np.unpackbits(np.frombuffer(b, np.uint8), count=len(a)).astype(bool) for a, b in zip(hits, before, strict=True)]
                items = [sorted({*a, *b}) for a, b in zip(items, batch.column("found_items").to_pylist(), strict=True)]
            columns = [batch.column(c) for c in names] + [
                pa.array(counts, pa.int64()),
                pa.array([int(h.sum()) for h in hits], pa.int64()),
                pa.array(items, pa.list_(pa.string())),
                pa.array([np.packbits(h).tobytes() if len(h) else b"" for h in hits], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_words", "n_hit", "found_items", "_hits"])

    schema = schema_of(kept).add("n_words", "long").add("n_hit", "long")
    return docs.mapInArrow(scan, schema.add("found_items", ArrayType(StringType())).add("_hits", "binary"))

"""Removes long passages that an earlier document has, found by recompression.

Rounds of pair naming shorten every text: each symbol draws a coin from its own
name, and a heads followed by a tails becomes one symbol, named after the two.
Names come from content alone, so all tasks name equal pairs alike, and equal
passages turn into equal symbols except for the few at their edges.  Stretches
of such symbols that two documents share reveal where long repeats can be; only
there are windows of words compared, which settles each repeat exactly.  Runs of
one word need no step of their own: their stretches share one name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage
from .words import Words, find_words, mix, name_runs, slices

WINDOW = 50
ROUNDS = 2
# A symbol spans up to 2**ROUNDS words, and each round can tie one symbol at
# either edge of a passage to its surroundings.
LONGEST = 2**ROUNDS
EDGE = LONGEST - 1
# A stretch is the symbols from one on that span so many words.
STRETCH_WORDS = 12
# In a repeated window, this many words in a row can each begin a stretch that
# lies between the edges; the smallest stretch among them is a mark.
SPREAD = WINDOW - 2 * EDGE - (STRETCH_WORDS + LONGEST - 1)
_NONE = np.uint64(2**64 - 1)


def compress(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Names of the symbols after all rounds, and the first word of each."""
    name, start, text = words.name, np.arange(len(words.name)), words.text_of_word()
    for k in range(ROUNDS):
        tails = mix(name + np.uint64(k + 1)) >> np.uint64(63) == 1
        joins = np.zeros(len(name), bool)
        joins[:-1] = ~tails[:-1] & tails[1:] & (text[1:] == text[:-1])
        left = np.flatnonzero(joins)
        name = name.copy()
        name[left] = mix(name[left] * np.uint64(0x9E3779B97F4A7C15) + mix(name[left + 1]))
        stays = np.ones(len(name), bool)
        stays[left + 1] = False
        name, start, text = name[stays], start[stays], text[stays]
    return name, start


def _slide(values: np.ndarray, size: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` of each value and the ``size - 1`` after it."""
    out, width = np.append(values, np.full(size, fill, np.uint64)), 1
    while 2 * width <= size:
        out, width = pick(out[:-width], out[width:]), 2 * width
    rest = size - width
    return pick(out[: len(values)], out[rest : rest + len(values)])


def marks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, first words and ends of the marked stretches."""
    name, start = compress(words)
    edges = np.append(start, len(words.name))
    last = np.searchsorted(edges, start + STRETCH_WORDS)
    last = np.minimum(last, len(start))
    fits = edges[last] - start >= STRETCH_WORDS
    fits &= edges[last] <= words.first[1:][words.text_of_word()[start]]
    first = np.flatnonzero(fits)
    named = name_runs(name, first, last[fits])
    value = np.full(len(words.name), _NONE)
    value[start[fits]] = named
    least = _slide(value, SPREAD, np.minimum, _NONE)
    # A stretch is marked if it is the smallest of any SPREAD words that hold it.
    best = _slide(least[::-1], SPREAD, np.maximum, 0)[::-1]
    marked = named <= best[start[fits]]
    return named[marked], start[fits][marked], edges[last[fits]][marked]


def _profiles(docs: DataFrame, id_type: str) -> DataFrame:
    """Word count, digest of all words and marks of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            named, at, _ = marks(words)
            text = words.text_of_word()[at]
            keep = words.counts[text] >= WINDOW
            ends = np.searchsorted(text[keep], np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(ends), pa.array(named[keep].view(np.int64)))
            bounds = words.text_start
            digests = [
                hashlib.sha256(b" ".join(words.data[a:b].tobytes().split())).hexdigest()
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            columns = [batch.column("doc_id"), batch.column("_text"), pa.array(words.counts, pa.int64()), pa.array(digests), found]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "_text", "n_words", "digest", "marks"])

    schema = f"doc_id {id_type}, _text long, n_words long, digest string, marks array<long>"
    return docs.mapInArrow(read, schema)


def _windows(candidates: DataFrame, id_type: str) -> DataFrame:
    """Windows with a shared mark inside: their name, and document and word where
    they start."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            named, start, end = marks(words)
            text = words.text_of_word()
            shared = batch.column("shared")
            owner = np.repeat(np.arange(batch.num_rows), shared.value_lengths().to_numpy(zero_copy_only=False))
            held = shared.flatten().to_numpy().view(np.uint64) ^ mix(owner.astype(np.uint64))
            on = np.isin(named ^ mix(text[start].astype(np.uint64)), held)
            cover = np.zeros(len(text) + 1, np.int64)
            np.add.at(cover, np.maximum(end[on] - WINDOW, words.first[text[start[on]]]), 1)
            np.add.at(cover, start[on] + 1, -1)
            names = words.grams(WINDOW)
            at = np.flatnonzero((np.cumsum(cover)[: len(names)] > 0) & (words.room()[: len(names)] >= WINDOW))
            owner = pa.array(text[at])
            place = (at - words.first[text[at]]).astype(np.int32)
            columns = [pa.array(names[at].view(np.int64)), *(batch.column(c).take(owner) for c in ("doc_id", "_text")), pa.array(place)]
            yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "_text", "at"])

    needed = candidates.select("doc_id", "_text", "text", "shared")
    return needed.mapInArrow(read, f"window long, doc_id {id_type}, _text long, at int")


def _cut(found: DataFrame, id_type: str) -> DataFrame:
    """What is left of each document without the windows that start at ``at``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, texts = [], []
            for text, at in zip(batch.column("text").to_pylist(), batch.column("at"), strict=True):
                words = text.encode().split()
                cover = np.zeros(len(words) + 1, np.int32)
                starts = at.values.to_numpy()
                np.add.at(cover, starts, 1)
                np.add.at(cover, starts + WINDOW, -1)
                left = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
                removed.append(len(words) - len(left))
                texts.append(b" ".join([words[k] for k in left]).decode())
            columns = [batch.column("doc_id"), batch.column("_text"), pa.array(removed, pa.int64()), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "_text", "n_removed", "kept_text"])

    return found.mapInArrow(cut, f"doc_id {id_type}, _text long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and ``kept_sha256``.

    Every word in a window of WINDOW words that also starts in a document with a
    smaller id is removed; ``kept_text`` is the rest, joined by single blanks, or
    null where nothing was removed.  Rows without an id are not compared.  Rows
    that share an id are not compared with each other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    profiles = stage(_profiles(texts, id_type), "repeat-profiles")

    # Later copies of a whole document are settled by its digest.
    known = profiles.where(f"doc_id IS NOT NULL AND n_words >= {WINDOW}")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = known.join(first, "digest").where("doc_id > first").select("doc_id", "_text").distinct()
    copies = stage(copies, "whole-copies")
    own = known.join(copies, ["doc_id", "_text"], "left_anti")
    marked = own.select("doc_id", "_text", F.explode(F.array_distinct("marks")).alias("mark"))
    shared = marked.groupBy("mark").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    hits = marked.join(shared, "mark").groupBy("doc_id", "_text").agg(F.collect_set("mark").alias("shared"))
    candidates = stage(texts.join(hits, ["doc_id", "_text"]).dropDuplicates(["doc_id", "_text"]), "repeat-candidates")

    windows = _windows(candidates, id_type)
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    gone = windows.join(earliest, "window").where("doc_id > a").groupBy("doc_id", "_text").agg(F.collect_list("at").alias("at"))
    edited = _cut(candidates.join(gone, ["doc_id", "_text"]).select("doc_id", "_text", "text", "at"), id_type)
    emptied = copies.select("doc_id", "_text", F.lit(None).cast("long").alias("n_removed"), F.lit("").alias("kept_text"))
    changed = edited.union(emptied)
    out = profiles.select("doc_id", "_text", "n_words", "digest").join(changed, ["doc_id", "_text"], "left")
    whole = F.when(F.col("kept_text").isNull(), F.lit(0)).otherwise(F.col("n_words"))
    return out.select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", whole).cast("long").alias("n_removed"),
        "kept_text",
        F.coalesce(F.sha2("kept_text", 256), "digest").alias("kept_sha256"),
    )

"""Ranked search for words over bit-sliced Bloom signatures.

``index_documents`` gives every document a Bloom signature of its terms.  Signatures
are kept bit by bit: one bit of many documents makes a row, so combining the few rows
of a term gives a bitmap of all documents that may have it.  A term is entered again
for 2, 4, 8, ... occurrences, which bounds how often a document has it.

``search`` adds up the highest score that each document can have for an item.  It scores
the most promising ones exactly, and then all documents whose bound isn't below the
score that the item's last result has by then.  A signature never misses a term, so
every document left out is provably not a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage
from .words import ALPHANUMERIC, Words, find_words, mix, slices

# Documents are indexed in blocks of about this many bytes of text.
BLOCK_BYTES = 1 << 22
# Bits of a signature for each term, and how many of them the term sets.
BITS_PER_TERM, HASHES = 16, 2
# Larger signatures fill up: their documents are ruled out less often.
MOST_BITS = 1 << 17
# Terms are entered for 1, 2, 4, ... occurrences, so many times at most.
LEVELS = 6
# Items whose texts have so many bytes together are searched for at once.
ITEM_BYTES = 1 << 22
# Documents with the highest bounds that are scored first, for each result wanted.
FIRST_LOOK = 4
INDEX = "doc_ids array<long>, lengths array<long>, n_bits long, bits binary"


def count_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, name and occurrences of each different term of each text."""
    text, name = words.text_of_word(), words.name
    order = np.lexsort((name, text))
    text, name = text[order], name[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (name[1:] != name[:-1])
    at = np.flatnonzero(new)
    return text[at], name[at], np.diff(np.append(at, len(text)))


def bit_rows(names: np.ndarray, level: int, n_bits: int) -> list[np.ndarray]:
    """The rows of a signature that terms set for 2**level occurrences."""
    seeds = [np.uint64(0x9E3779B97F4A7C15 * (level * HASHES + k + 1) % (1 << 64)) for k in range(HASHES)]
    return [(mix(names + seed) & np.uint64(n_bits - 1)).astype(np.int64) for seed in seeds]


def index_documents(docs: DataFrame) -> DataFrame:
    """Signatures of all documents (``doc_id``, ``text``) with a term, in blocks of
    documents with about as many terms: ``doc_ids``, ``lengths`` (terms with repeats),
    ``n_bits`` rows of ``bits``, each with one bit for every document."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=BLOCK_BYTES):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            text, name, times = count_terms(words)
            level = np.minimum(np.log2(times).astype(int), LEVELS - 1)
            entries = np.bincount(text, level + 1, batch.num_rows)
            wanted = 2 ** np.ceil(np.log2(np.maximum(entries, 4) * BITS_PER_TERM)).astype(int)
            wanted = np.where(entries > 0, np.minimum(wanted, MOST_BITS), 0)
            for n_bits in np.unique(wanted[wanted > 0]).tolist():
                held = np.flatnonzero(wanted == n_bits)
                place = np.full(batch.num_rows, -1)
                place[held] = np.arange(len(held))
                bits = np.zeros((n_bits, len(held)), bool)
                for k in range(LEVELS):
                    some = (place[text] >= 0) & (level >= k)
                    for row in bit_rows(name[some], k, n_bits):
                        bits[row, place[text[some]]] = True
                ids = batch.column("doc_id").take(pa.array(held)).to_pylist()
                columns = {"doc_ids": [ids], "lengths": [words.counts[held]], "n_bits": [n_bits]}
                yield pa.RecordBatch.from_pydict(columns | {"bits": [np.packbits(bits, axis=1).tobytes()]}, INDEX_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


INDEX_SCHEMA = pa.schema(
    [("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_bits", pa.int64()), ("bits", pa.binary())]
)


@dataclass
class Items:
    """Terms of the items that are searched for, and what scores depend on."""

    terms: np.ndarray  # different terms of all items, in order of their names
    places: np.ndarray  # each item's terms one after the other, as indexes of terms
    first: np.ndarray  # where each item's terms begin in places
    weights: np.ndarray | None = None  # of terms
    n_docs: int = 0
    n_words: int = 0
    least: np.ndarray | None = None  # scores that each item's results have at least

    @classmethod
    def read(cls, texts: list[str]) -> Items:
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        terms, places = np.unique(words.name, return_inverse=True)
        return cls(terms, places, words.first[:-1])

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which names are terms of an item, and which terms these are."""
        at = np.minimum(np.searchsorted(self.terms, names), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == names)
        return hit, at[hit]

    def slowing(self, lengths: np.ndarray) -> np.ndarray:
        """How strongly each document's length damps repeated terms."""
        return 100 - 75 + 75 * lengths * self.n_docs // self.n_words

    def add_up(self, gains: np.ndarray) -> np.ndarray:
        """Scores by item and document from what each term gives each document."""
        return np.add.reduceat(gains[self.places], self.first, axis=0)

    def bounds(self, lengths: np.ndarray, n_bits: int, bits: bytes) -> np.ndarray:
        """The highest score that each document of a block can have for each item."""
        rows = np.frombuffer(bits, np.uint8).reshape(n_bits, -1)
        level = np.zeros((len(self.terms), len(lengths)), np.int8)
        found = np.full((len(self.terms), rows.shape[1]), 255, np.uint8)
        for k in range(LEVELS):
            for row in bit_rows(self.terms, k, n_bits):
                found &= rows[row]
            level += np.unpackbits(found, axis=1, count=len(lengths)).view(np.int8)
        # Without the last level, a term occurs fewer than 2**level times.
        times = np.minimum(2 ** np.arange(LEVELS + 1)[:, None] - 1, lengths)
        times[LEVELS] = lengths
        gain = saturate(times, self.slowing(lengths))
        return self.add_up(self.weights[:, None] * gain[level, np.arange(len(lengths))])


def saturate(times: np.ndarray, slowing: np.ndarray) -> np.ndarray:
    """What a term of weight 1 gives a document that has it so many times."""
    return 1_000_000_000 * times // (1000 * times + 8 * slowing)


def _count_documents(docs: DataFrame, items: Items) -> None:
    """Sets the weights of the items' terms, which depend on all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, n_docs, n_words = np.zeros(len(sent.value.terms), np.int64), 0, 0
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hit, term = sent.value.find(words.name)
            pairs = np.unique(words.text_of_word()[hit] * len(holders) + term)
            holders += np.bincount(pairs % len(holders), minlength=len(holders))
            n_docs, n_words = n_docs + int((words.counts > 0).sum()), n_words + len(words.name)
        at = np.flatnonzero(holders)
        # Two more rows carry the totals.
        columns = {"term": [*at.tolist(), -1, -2], "n": [*holders[at].tolist(), n_docs, n_words]}
        yield pa.RecordBatch.from_pydict(columns)

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in counts.collect()}
    items.n_docs, items.n_words = found.pop(-1, 0), found.pop(-2, 0)
    holders = np.zeros(len(items.terms))
    holders[list(found)] = list(found.values())
    items.weights = np.floor(1000 * np.log((2.0 * items.n_docs + 2) / (2 * holders + 1))).astype(np.int64)


def _best(scores: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of each item, with their ``rank``."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _candidates(index: DataFrame, items: Items, n: int | None) -> DataFrame:
    """``item``, ``doc_id`` and bound (``score``) of the ``n`` highest bounds of each item
    in each block, or of all bounds that reach the items' least scores."""
    sent = index.sparkSession.sparkContext.broadcast(items)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, lengths, n_bits, bits = (column[k] for column in batch.columns)
                scores = sent.value.bounds(lengths.values.to_numpy(), n_bits.as_py(), bits.as_buffer())
                if n is None:
                    least = sent.value.least
                else:
                    last = max(scores.shape[1] - n, 0)
                    least = np.partition(scores, last, axis=1)[:, last]
                item, doc = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                columns = [pa.array(item), ids.values.take(pa.array(doc)), pa.array(scores[item, doc])]
                yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return index.mapInArrow(bound, "item long, doc_id long, score long")


def _score(docs: DataFrame, candidates: DataFrame, items: Items) -> DataFrame:
    """Exact ``score`` of each candidate (``item``, ``doc_id``), if above 0."""
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hit, term = wanted.find(words.name)
            pairs, times = np.unique(words.text_of_word()[hit] * len(wanted.terms) + term, return_counts=True)
            text, term = np.divmod(pairs, len(wanted.terms))
            gain = wanted.weights[term] * saturate(times, wanted.slowing(words.counts)[text])
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            found = []
            for k, asked in enumerate(batch.column("items")):
                gains = np.zeros(len(wanted.terms), np.int64)
                gains[term[ends[k] : ends[k + 1]]] = gain[ends[k] : ends[k + 1]]
                item = asked.values.to_numpy()
                found.append((np.full(len(item), k), item, wanted.add_up(gains)[item]))
            if found:
                doc, item, scores = map(np.concatenate, zip(*found, strict=True))
                some = scores > 0
                columns = [pa.array(item[some]), batch.column("doc_id").take(pa.array(doc[some])), pa.array(scores[some])]
                yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    asked = candidates.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("item").alias("items"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(asked, F.col("doc_id").eqNullSafe(F.col("id")))
    return texts.select("doc_id", "text", "items").mapInArrow(score, "item long, doc_id long, score long")


def _groups(items: DataFrame) -> Iterator[list[tuple]]:
    """Items with a term, in groups of about ITEM_BYTES."""
    group, size = [], 0
    for item_id, text in items.select("item_id", "text").distinct().toLocalIterator():
        if text is None or not len(find_words(pa.array([text]), ALPHANUMERIC).name):
            continue
        group.append((item_id, text))
        size += len(text)
        if size >= ITEM_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def search(docs: DataFrame, index: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` documents with the highest scores for each item (``item_id``, ``text``):
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters; A-Z counts as a-z.
    A document scores for each term of the item that it has, the more the rarer the term
    and the more often it occurs in the document, measured by the document's length.
    ``index`` is what ``index_documents`` made of ``docs``.

    Scores above 0 count only, so null and empty texts are never found; fewer than ``n``
    documents are returned if fewer have one.  Equal scores are ranked by doc_id, nulls
    last.  Every row of ``docs`` is ranked by itself, also if it repeats another's id;
    items that are repeated in full are searched for once.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], items.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for group in _groups(items):
        wanted = Items.read([text for _, text in group])
        _count_documents(docs, wanted)
        if not wanted.n_words:
            continue
        first = _best(_candidates(index, wanted, FIRST_LOOK * n), FIRST_LOOK * n)
        reached = _best(_score(docs, first, wanted), n).where(F.col("rank") == n).collect()
        wanted.least = np.zeros(len(group), np.int64)
        wanted.least[[r["item"] for r in reached]] = [r["score"] for r in reached]
        found = _best(_score(docs, stage(_candidates(index, wanted, None), "candidates"), wanted), n)
        ids = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(group)], f"item long, item_id {dict(items.dtypes)['item_id']}")
        out = out.union(found.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return out

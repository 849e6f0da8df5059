"""Toxic spans by a linear-chain conditional random field.

Each word is plain or toxic.  Known words and word stems have weights for being
toxic, and the four steps from one word to the next have weights of their own; the forward
and backward passes turn them into each word's probability given the whole text.
A document's score is fitted on those probabilities, and words that are likelier
toxic than not are reported with their places.

The labels at hand are those of documents.  For training, a word of a toxic
document counts as toxic if it is found in toxic documents far more often than
chance explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from .staging import schema_of, stage
from .words import ALPHANUMERIC, Words, find_words, slices

# Labelled documents of either kind that the model is fitted on, at most.
SAMPLE_DOCS = 700
# Sampled documents in which a word or stem must occur to get a weight of its own.
LEAST_DOCS = 3
# Besides a word itself, beginnings of so many bytes have weights, as inflected
# forms share them.
STEMS = (4, 6)
CHUNK = 256


def _scan(toxic: np.ndarray, first: np.ndarray, step: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Share of the two states after each word, from left to right.

    ``toxic``: weight of the toxic state against the plain one, per word;
    ``first``: words that begin a text; ``step[x, y]``: weight of y after x.  All
    texts form one chain.  Its pieces of CHUNK words are multiplied side by side,
    then linked, then filled in.
    """
    n = -(-len(toxic) // CHUNK)
    gain, begins = np.ones(n * CHUNK), np.ones(n * CHUNK, bool)
    gain[: len(toxic)], begins[: len(toxic)] = toxic, first
    gain, begins = gain.reshape(n, CHUNK), begins.reshape(n, CHUNK)

    def advance(state: np.ndarray, k: int) -> np.ndarray:
        after = (state.reshape(-1, 2) @ step).reshape(state.shape)
        total = state.sum(axis=-1, keepdims=True)
        reset = begins[:, k].reshape(-1, *[1] * (state.ndim - 1))
        after = np.where(reset, total * start, after)
        after[..., 1] *= gain[:, k].reshape(-1, *[1] * (state.ndim - 2))
        return after / after.sum(axis=tuple(range(1, after.ndim)), keepdims=True)

    whole = np.broadcast_to(np.eye(2), (n, 2, 2))
    for k in range(CHUNK):
        whole = advance(whole, k)
    state, entry = np.array([0.5, 0.5]), np.empty((n, 2))
    for i in range(n):
        entry[i] = state
        state = state @ whole[i]
        state = state / state.sum()
    out = np.empty((n, CHUNK, 2))
    for k in range(CHUNK):
        out[:, k] = entry = advance(entry, k)
    return out.reshape(-1, 2)[: len(toxic)]


def marginals(
    toxic: np.ndarray, first: np.ndarray, step: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each word is toxic; the forward and backward shares."""
    ends = np.append(first[1:], True)
    forward = _scan(toxic, first, step, start)
    backward = _scan(toxic[::-1], ends[::-1], step.T, np.ones(2))[::-1]
    both = forward * backward
    both[:, 1] /= toxic
    return both[:, 1] / both.sum(axis=1), forward, backward


def traits(words: Words) -> np.ndarray:
    """Names of each word and of its stems, one column for each."""
    stems = [words.stems(n) ^ np.uint64(n) for n in STEMS]
    return np.column_stack([words.name, *stems])


@dataclass
class Tagger:
    names: np.ndarray  # of known words and stems, in order
    weights: np.ndarray  # of each, and last of all others
    step: np.ndarray
    start: np.ndarray
    score: np.ndarray  # weights of a document's features

    def known(self, words: Words) -> np.ndarray:
        """Indexes of the weights of each word."""
        names = traits(words)
        at = np.searchsorted(self.names, names)
        at[at == len(self.names)] = 0
        return np.where(self.names[at] == names, at, len(self.names)) if len(self.names) else at

    def tag(self, words: Words) -> np.ndarray:
        """Probability that each word is toxic."""
        if not len(words.name):
            return np.zeros(0)
        first = np.zeros(len(words.name), bool)
        first[words.first[:-1][words.counts > 0]] = True
        return marginals(np.exp(self.weights[self.known(words)].sum(axis=1)), first, self.step, self.start)[0]

    def features(self, words: Words, toxic: np.ndarray) -> np.ndarray:
        """Per document: one, the expected number of toxic words (as a logarithm),
        and the chance that there is any."""
        text, n = words.text_of_word(), len(words.counts)
        expected = np.bincount(text, toxic, n)
        none = np.exp(np.bincount(text, np.log1p(-np.minimum(toxic, 1 - 1e-9)), n))
        return np.column_stack([np.ones(n), np.log1p(expected), 1 - none])

    def scores(self, words: Words, toxic: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(words, toxic) @ self.score))


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray, rounds: int = 30) -> Tagger:
    """Fits a tagger to documents with a 0/1 label; ``weights`` says how many
    documents each of them stands for."""
    words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    text = words.text_of_word()
    held = traits(words)
    seen = np.unique(np.column_stack([held.T.ravel(), np.tile(text, held.shape[1]).astype(np.uint64)]), axis=0)
    names, place, docs = np.unique(seen[:, 0], return_inverse=True, return_counts=True)
    bad = np.bincount(place, labels[seen[:, 1].astype(int)], len(names))
    share = labels.mean() if len(labels) else 0.0
    beyond_chance = bad - docs * share > 4 * np.sqrt(docs * share * (1 - share))
    offends = (bad > 0.8 * docs) & beyond_chance
    keep = docs >= LEAST_DOCS
    model = Tagger(names[keep], np.zeros(keep.sum() + 1), np.ones((2, 2)), np.ones(2), np.zeros(3))
    if not len(words.name):
        return model
    at = model.known(words)
    truth = np.append(offends[keep], False)[at].any(axis=1) & (labels[text] == 1)
    first = np.zeros(len(at), bool)
    first[words.first[:-1][words.counts > 0]] = True
    later = np.flatnonzero(~first)

    # Parameters: word weights, then logarithms of the steps and of the start.
    size = len(model.weights)
    now, slope, scale = np.zeros(size + 6), np.zeros(size + 6), np.zeros(size + 6)
    aim = np.zeros(size + 6)
    columns = at.shape[1]
    aim[:size] = np.bincount(at.ravel(), np.repeat(truth, columns), size)
    aim[size : size + 4] = np.bincount(2 * truth[later - 1] + truth[later], minlength=4)
    aim[size + 4 :] = np.bincount(truth[first].astype(int), minlength=2)
    for k in range(1, rounds + 1):
        step, start = np.exp(now[size : size + 4]).reshape(2, 2), np.exp(now[size + 4 :])
        toxic, forward, backward = marginals(np.exp(now[at].sum(axis=1)), first, step, start)
        pairs = forward[later - 1][:, :, None] * step * backward[later][:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        got = np.concatenate(
            [np.bincount(at.ravel(), np.repeat(toxic, columns), size), pairs.sum(axis=0).ravel(), [(1 - toxic[first]).sum(), toxic[first].sum()]]
        )
        ascent = aim - got - 0.1 * now
        slope, scale = 0.8 * slope + 0.2 * ascent, 0.95 * scale + 0.05 * ascent**2
        now += 0.3 * (slope / (1 - 0.8**k)) / (np.sqrt(scale / (1 - 0.95**k)) + 1e-8)
    model.weights, model.start = now[:size], np.exp(now[size + 4 :])
    model.step = np.exp(now[size : size + 4]).reshape(2, 2)

    x = model.features(words, model.tag(words))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ model.score))
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + np.eye(3)
        model.score = model.score + np.linalg.solve(bend, x.T @ (weights * (labels - p)) - model.score)
    return model


def train(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Fits a tagger to a random sample of at most SAMPLE_DOCS documents of each
    kind.  ``labels`` has ``doc_id`` and ``toxic``; a document or text with
    contradicting labels counts as toxic, and rows without an id or a label are left out."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS) for kind in (0, 1)]
    sample = stage(picked[0].union(picked[1]), "labelled")
    rows = docs.where("text IS NOT NULL").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")
    # Words of a text that is there many times would look like words of its label.
    texts = rows.groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    found = texts.orderBy("doc_id").limit(2 * SAMPLE_DOCS).collect()
    toxic = np.array([r["toxic"] for r in found], int)
    held = np.maximum(np.bincount(toxic, minlength=2), 1)
    stands_for = np.array([counts.get(k, 0) / held[k] for k in (0, 1)])
    return fit([r["text"] for r in found], toxic, stands_for[toxic] if len(toxic) else np.zeros(0))


SPAN = StructType().add("start", IntegerType()).add("end", IntegerType())


def score_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` without their text, with ``score`` (0 to 1) and ``toxic_spans``,
    the character ranges of toxic words.  A null text is scored as an empty one;
    columns with the name of an added one are replaced."""
    loaded = docs.sparkSession.sparkContext.broadcast(tagger)
    kept = docs.drop("score", "toxic_spans")
    names = [c for c in kept.columns if c != "text"]
    schema = schema_of(kept.drop("text")).add("score", DoubleType()).add("toxic_spans", ArrayType(SPAN))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded.value
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            toxic = model.tag(words)
            hit = np.flatnonzero(toxic >= 0.5)
            text = words.text_of_word()[hit]
            chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
            base = chars[words.text_start[text]]
            spans = pa.StructArray.from_arrays(
                [pa.array((chars[x[hit]] - base).astype(np.int32)) for x in (words.start, words.end)], ["start", "end"]
            )
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            columns = [pa.array(model.scores(words, toxic)), pa.ListArray.from_arrays(pa.array(ends), spans)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *columns], schema.names)

    return kept.mapInArrow(score, schema)

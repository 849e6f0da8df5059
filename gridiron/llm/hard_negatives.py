"""Hard negatives: rows of other labels that are almost as close as a positive.

Every vector is turned by a few random rotations.  The signs after each make a one-bit
code, stored with the code's alignment, the length of what the code tells of the vector;
the next rotation takes what is left.  Counting common bits then estimates an inner
product, and by the Cauchy-Schwarz inequality the error is at most the length of the
last rest times that of the other vector.  So each pair has an interval that surely
holds its score.  Only pairs whose interval may be among the wanted ones are scored, in
integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

# Each code leaves about six tenths of what it was made from.
CODES = 6
# Bits to which an anchor's turned components are rounded; the error is accounted for.
PLANES = 6
# Rows and anchors that one task compares, and anchors at a time.
BLOCK_ROWS, BLOCK_ANCHORS, STEP = 8192, 512, 32
# Pairs that are scored at a time.
SCORED_PAIRS = 1 << 16
FAR = 1 << 62
ENCODED = ["vec_id", "label", "vector", "codes", "aligned", "rest"]
FOUND = ["anchor_id", "of", "vec_id", "score"]


@cache
def rotation(k: int, size: int) -> np.ndarray:
    return np.linalg.qr(np.random.RandomState(k).randn(size, size))[0]


def make_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (row, code, 64-bit words), their alignments, and the length of the rest."""
    rest, codes, aligned = vectors.astype(float), [], []
    for k in range(CODES):
        turned = rest @ rotation(k, vectors.shape[1])
        signs = turned >= 0
        aligned.append(np.abs(turned).mean(axis=1))
        codes.append(np.packbits(signs, axis=1).view(np.uint64))
        rest = rest - aligned[-1][:, None] * np.where(signs, 1.0, -1.0) @ rotation(k, vectors.shape[1]).T
    return np.stack(codes, axis=1), np.stack(aligned, axis=1), np.linalg.norm(rest, axis=1)


def intervals(anchors: np.ndarray, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and highest possible inner product of each anchor with each row."""
    size = anchors.shape[1]
    length = np.linalg.norm(anchors, axis=1)
    middle, width = np.zeros((len(anchors), len(codes))), np.outer(length, rest)
    for k in range(CODES):
        turned = anchors @ rotation(k, size)
        low = turned.min(axis=1, keepdims=True)
        unit = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1e-9) / (2**PLANES - 1)
        levels = np.rint((turned - low) / unit).astype(np.int64)
        common = np.zeros(middle.shape, np.int32)
        for plane in range(PLANES):
            bits = np.packbits(levels >> plane & 1, axis=1).view(np.uint64)
            for word in range(size // 64):
                common += np.bitwise_count(bits[:, word, None] & codes[:, k, word]).astype(np.int32) << plane
        ones = np.bitwise_count(codes[:, k]).sum(axis=1, dtype=np.int64)
        middle += aligned[:, k] * (low * (2 * ones - size) + unit * (2 * common - levels.sum(axis=1, keepdims=True)))
        rounded = np.linalg.norm(turned - (low + unit * levels), axis=1)
        width += np.outer(rounded, aligned[:, k] * size**0.5)
    width += 1 + 1e-9 * np.outer(length, aligned.sum(axis=1) * size**0.5 + rest)  # for the arithmetic itself
    return middle - width, middle + width


def _encode(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` as packed integers, filled up with zeros, with their codes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.zeros((batch.num_rows, size), np.int64)
            lengths = batch.column("vector").value_lengths().to_numpy()
            held[np.arange(size) < lengths[:, None]] = batch.column("vector").flatten().to_numpy()
            packed = [pa.array([row.tobytes() for row in part], pa.binary()) for part in (held, *make_codes(held))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *packed], ENCODED)

    return vectors.mapInArrow(encode, "vec_id long, label long, vector binary, codes binary, aligned binary, rest binary")


def _unpack(table: pa.Table, column: str, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind).reshape(len(table), *shape)


def _first_of_each(group: np.ndarray, score: np.ndarray, tie: np.ndarray, n: int) -> np.ndarray:
    """Indexes of the ``n`` highest scores of each group, the smaller tie first."""
    order = np.lexsort((tie, -score, group))
    group = group[order]
    return order[np.arange(len(group)) - np.searchsorted(group, group) < n]


def _compare(asked: pa.Table, rows: pa.Table, size: int, n: int, same_label: bool) -> pa.Table:
    """``_closest`` within one block of anchors and one of rows."""
    anchor_ids, anchor_labels, ids, labels = (t.column(c).to_numpy() for t in (asked, rows) for c in ("vec_id", "label"))
    anchors, vectors = (_unpack(t, "vector", np.int64, size) for t in (asked, rows))
    coded = _unpack(rows, "codes", np.uint64, CODES, size // 64), _unpack(rows, "aligned", float, CODES), _unpack(rows, "rest", float, 1)[:, 0]
    ranges = asked.column("ranges").to_pylist()
    found = []
    for at in range(0, len(anchors), STEP):
        least, most = intervals(anchors[at : at + STEP].astype(float), *coded)
        part = slice(at, at + STEP)
        usable = ((anchor_labels[part, None] == labels) == same_label) & (anchor_ids[part, None] != ids)
        for k in range(max(map(len, ranges[part]))):
            mine = [j for j, held in enumerate(ranges[part]) if k < len(held)]
            of, low, high = (np.array([ranges[at + j][k][c] for j in mine])[:, None] for c in ("of", "low", "high"))
            sure = usable[mine] & (100 * least[mine] >= low) & (100 * most[mine] <= high)
            # At least n rows in range score so much: what stays below isn't wanted.
            reached = np.where(sure, least[mine], -np.inf)
            reached = np.partition(reached, -n, axis=1)[:, -n, None] if len(ids) >= n else -np.inf
            maybe = usable[mine] & (100 * most[mine] >= low) & (100 * least[mine] <= high) & (most[mine] >= reached)
            j, row = np.nonzero(maybe)
            anchor = np.array(mine, int)[j] + at
            cuts = [slice(k, k + SCORED_PAIRS) for k in range(0, len(row), SCORED_PAIRS)]
            score = np.concatenate([np.zeros(0, int), *(np.einsum("ij,ij->i", anchors[anchor[c]], vectors[row[c]]) for c in cuts)])
            fits = (100 * score >= low[j, 0]) & (100 * score <= high[j, 0])
            j, row, anchor, score = j[fits], row[fits], anchor[fits], score[fits]
            best = _first_of_each(j, score, ids[row], n)
            found.append((anchor_ids[anchor[best]], of[j[best], 0], ids[row[best]], score[best]))
    return pa.table([np.concatenate(c) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 4, FOUND)


def _closest(rows: DataFrame, asked: DataFrame, size: int, n: int, same_label: bool) -> DataFrame:
    """The ``n`` rows with the highest scores in each range that an anchor asks for.

    ``asked`` holds anchors with ``ranges``, an array of (of, low, high): the name of the
    range and 100 times the least and the highest score.  Rows have the anchor's label if
    ``same_label``, else another.  Returns ``anchor_id``, ``of``, ``vec_id``, ``score``
    and ``rank``.  Every block of anchors meets every block of rows in a task of its own.
    """
    wide, tall = (F.lit(1 + t.count() // most) for t, most in ((rows, BLOCK_ROWS), (asked, BLOCK_ANCHORS)))
    own = F.xxhash64("vec_id", "vector")

    def block(count: Column) -> Column:
        # The same type as the numbers of a sequence: blocks whose numbers have other
        # types are shuffled to other tasks, and never meet.
        return F.pmod(own, count).cast("int")

    rows = rows.withColumns({"x": block(wide), "y": F.explode(F.sequence(F.lit(0), tall - 1))})
    asked = asked.select("vec_id", "label", "vector", "ranges", block(tall), F.explode(F.sequence(F.lit(0), wide - 1)))
    asked = asked.toDF("vec_id", "label", "vector", "ranges", "y", "x")  # columns of its own, apart from those of rows

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return _compare(left, right, size, n, same_label)

    found = asked.groupBy("x", "y").cogroup(rows.groupBy("x", "y")).applyInArrow(compare, "anchor_id long, of long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """Rows to learn from, as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; a
    score is an inner product.  The positives of an anchor are the rows of its label with
    the highest scores, and the negatives of a positive those of other labels that score
    highest between the two percentages of its score.  Equal scores are ranked by vec_id.

    Rows with a null id, label, vector or component take no part.  Shorter vectors count
    as filled up with zeros.  Rows with the anchor's own id are neither positives nor
    negatives of it.  A positive without a row in its range has no result.
    """
    known = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"), is_anchor.alias("asks"))
    known = known.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    longest = known.agg(F.max(F.size("vector"))).first()[0] or 1
    size = 64 * -(-longest // 64)
    rows = stage(_encode(known, size), "vector-codes")
    anchors = rows.join(known.where("asks").select("vec_id").distinct(), "vec_id", "left_semi")

    def score_range(of: Column, low: Column, high: Column) -> Column:
        return F.struct(of.alias("of"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anything = F.array(score_range(F.col("vec_id"), F.lit(-FAR), F.lit(FAR)))
    close = _closest(rows, anchors.withColumn("ranges", anything), size, positives, same_label=True)
    close = stage(close.select("anchor_id", F.col("vec_id").alias("of"), F.col("score").alias("positive_score")), "positives")
    ranges = F.collect_list(score_range(F.col("of"), low_percent * F.col("positive_score"), high_percent * F.col("positive_score")))
    asked = anchors.join(close.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranges.alias("ranges")), "vec_id")
    found = _closest(rows, asked, size, negatives, same_label=False).join(close, ["anchor_id", "of"])
    return found.select(
        "anchor_id",
        F.col("of").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )

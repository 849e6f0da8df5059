"""Removes passages of whole lines that an earlier document already has.

Documents that overlap are found through hashes of lines they share.  Short lines
are too common to tell anything, so they count only together with their neighbours:
each hash covers just enough lines to have LEAST_WORDS, and leads only to the first
document that has it.  A passage which thousands of documents share thus costs one
pair for each of them and needs no cut-off.  Each pair is aligned by patience diff,
and the aligned blocks go from the later document.  What is left of it is aligned
again until it shares no block with the earlier one, since one alignment keeps a
single order and so misses moved and repeated passages.

Long documents are aligned in parts, which overlap by as many lines as a hash can
cover.  A pair therefore never holds more than two parts, however long its texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage
from .words import SPACED, find_words, name_runs, slices

LINE = np.arange(256) != 0x0A
# A passage is removed only if it has so many words.
LEAST_WORDS = 8
# Lines of a part, without those that it shares with the next one.
PART_LINES = 32
# Every line has a word, so the other lines of a short passage are no more than these.
OVERLAP = LEAST_WORDS - 1

PART = ["doc_id", "_text", "_part"]
Match = tuple[int, int]


def short_passages(before: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of every run of lines that has LEAST_WORDS, but has
    fewer without its last line or without its first.

    ``before`` counts the words before each line, with the total as one more
    entry; ``first`` and ``end`` bound the lines of each line's text.
    """
    line = np.arange(len(first))
    stop = np.searchsorted(before, before[:-1] + LEAST_WORDS)
    start = np.searchsorted(before, before[1:] - LEAST_WORDS, "right") - 1
    onward, back = stop <= end, start >= first
    runs = np.concatenate([np.stack([line, stop], 1)[onward], np.stack([start, line + 1], 1)[back]])
    runs = np.unique(runs, axis=0)
    return runs[:, 0], runs[:, 1]


def _anchors(a: Sequence[int], b: Sequence[int]) -> list[Match]:
    """Lines that occur once on either side: the longest chain in the order of both."""
    once_a, once_b = Counter(a), Counter(b)
    place = {line: i for i, line in enumerate(a) if once_a[line] == 1}
    common = [(place[line], j) for j, line in enumerate(b) if once_b[line] == 1 and line in place]
    ends: list[int] = []  # smallest last line of a chain of each length
    tops: list[int] = []
    before = []
    for k, (i, _) in enumerate(common):
        length = bisect_left(ends, i)
        before.append(tops[length - 1] if length else -1)
        ends[length : length + 1], tops[length : length + 1] = [i], [k]
    chain, k = [], tops[-1] if tops else -1
    while k >= 0:
        chain.append(common[k])
        k = before[k]
    return chain[::-1]


def patience_diff(a: Sequence[int], b: Sequence[int]) -> list[Match]:
    """Aligned pairs of equal lines, ascending on both sides."""
    found: list[Match] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        chain = [(a0 + i, b0 + j) for i, j in _anchors(a[a0:a1], b[b0:b1])]
        if chain:
            found += chain
            edges = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


def _aligned_blocks(a: Sequence[int], b: Sequence[int]) -> Iterator[range]:
    """Runs of lines of ``b`` that are aligned without a gap."""
    matches = patience_diff(a, b)
    start = 0
    for k in range(1, len(matches) + 1):
        if k == len(matches) or matches[k] != (matches[k - 1][0] + 1, matches[k - 1][1] + 1):
            yield range(matches[start][1], matches[k - 1][1] + 1)
            start = k


def _common_blocks(a: Sequence[int], b: Sequence[int]) -> Iterator[range]:
    """Every run of lines of ``b`` that ``a`` has too and that can't be made longer."""
    places = defaultdict(list)
    for i, line in enumerate(a):
        places[line].append(i)
    for j, line in enumerate(b):
        for i in places.get(line, ()):
            if i and j and a[i - 1] == b[j - 1]:
                continue
            n = 1
            while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
                n += 1
            yield range(j, j + n)


def _runs(lines: Sequence[int]) -> Iterator[tuple[int, int]]:
    """First and end of each run of consecutive numbers in an ascending list."""
    start = 0
    for k in range(1, len(lines) + 1):
        if k == len(lines) or lines[k] != lines[k - 1] + 1:
            yield lines[start], lines[k - 1] + 1
            start = k


def repeated_lines(a: Sequence[int], b: Sequence[int], words: Sequence[int]) -> list[int]:
    """Lines of ``b`` in blocks of LEAST_WORDS or more that ``a`` has too.
    ``words`` counts the words of each line of ``b``."""
    known = set(a)
    gone: set[int] = set()
    todo = list(_runs([j for j, line in enumerate(b) if line in known]))
    while todo:
        start, end = todo.pop()
        # A block can reach into neighbours that are gone already.
        low, high = max(start - OVERLAP, 0), min(end + OVERLAP, len(b))
        wanted = set(range(start, end)) - gone

        def new(blocks: Iterator[range]) -> Iterator[set[int]]:
            for block in blocks:
                lines = range(low + block.start, low + block.stop)
                if sum(words[j] for j in lines) >= LEAST_WORDS and not wanted.isdisjoint(lines):
                    yield set(lines)

        found = set().union(*new(_aligned_blocks(a, b[low:high])))
        if not found:
            # No line is unique here, or the order differs: take the longest block.
            found = max(new(_common_blocks(a, b[low:high])), key=len, default=set())
        if found:
            gone |= found
            todo += _runs(sorted(wanted - found))
    return sorted(gone)


def _lists(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.ListArray:
    """The lists ``values[start:end]``, which may overlap."""
    offsets = np.append(0, np.cumsum(end - start))
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[at]))


def _parts(docs: DataFrame) -> DataFrame:
    """The parts of each document: hashes, indexes and word counts of their lines,
    of which those without words are left out, and the hashes of the short
    passages that begin in them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines, words = find_words(batch.column("text"), LINE), find_words(batch.column("text"), SPACED)
            before = np.searchsorted(words.start, np.append(lines.start, len(lines.data)))
            full = np.flatnonzero(np.diff(before))
            before = np.append(before[full], before[-1])
            text = lines.text_of_word()[full]
            breaks = np.flatnonzero(~LINE[lines.data])
            index = np.searchsorted(breaks, lines.start[full]) - np.searchsorted(breaks, lines.text_start[text])
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            first, end = bounds[text], bounds[text + 1]
            start, stop = short_passages(before, first, end)
            passages = name_runs(lines.name[full], start, stop).view(np.int64)
            number = np.arange(len(full)) - first
            part = np.flatnonzero(number % PART_LINES == 0)
            part_end = np.minimum(part + PART_LINES + OVERLAP, end[part])
            of_part = np.searchsorted(start, np.append(part, len(full)))
            owner = pa.array(text[part])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(owner),
                    batch.column("_text").take(owner),
                    pa.array(number[part] // PART_LINES, pa.int32()),
                    _lists(lines.name[full].view(np.int64), part, part_end),
                    _lists(index.astype(np.int32), part, part_end),
                    _lists(np.diff(before).astype(np.int32), part, part_end),
                    _lists(passages, of_part[:-1], of_part[1:]),
                ],
                [*PART, "lines", "index", "words", "passages"],
            )

    schema = (
        "doc_id {}, _text long, _part int, lines array<long>, index array<int>, words array<int>, passages array<long>"
    )
    return docs.mapInArrow(read, schema.format(docs.schema["doc_id"].dataType.simpleString()))


def _align(pairs: DataFrame) -> DataFrame:
    """The indexes of the lines that each later part loses to the earlier one."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("earlier", "lines", "index", "words"))
            gone = [[index[j] for j in repeated_lines(a, b, words)] for a, b, index, words in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_text"), pa.array(gone, pa.list_(pa.int32()))],
                ["doc_id", "_text", "gone"],
            )

    needed = pairs.select("doc_id", "_text", "earlier", "lines", "index", "words")
    id_type = pairs.schema["doc_id"].dataType.simpleString()
    return needed.mapInArrow(align, f"doc_id {id_type}, _text long, gone array<int>")


def _overlaps(parts: DataFrame) -> DataFrame:
    """Each part of a later document with the lines of every part that was the
    first to have one of its short passages."""
    passages = parts.select(*PART, F.explode("passages").alias("passage"))
    holders = passages.groupBy("passage").agg(F.min(F.struct(*PART)).alias("first"), F.max("doc_id").alias("last"))
    # Read from files, so that the joins can split the rows of a common passage.
    shared = stage(holders.where("first.doc_id < last").select("passage", "first"), "shared-passages")
    pairs = passages.join(shared, "passage").where("doc_id > first.doc_id").select(*PART, "first").distinct()
    lines = parts.drop("passages")
    firsts = shared.select("first.*").distinct()
    earlier = lines.join(firsts, PART, "left_semi").groupBy(F.struct(*PART).alias("first"))
    earlier = stage(earlier.agg(F.first("lines").alias("earlier")), "first-lines")
    return pairs.join(lines.dropDuplicates(PART), PART).join(earlier, "first")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` freed of passages that a document with a smaller
    ``doc_id`` has, and with ``removed_lines``: the indexes of the removed lines,
    counted from 0, or an empty array.

    Every removed line stays in an earlier document.  Lines without words are
    never removed, and passages run on across them.  Rows without an id or with a
    null or empty text stay as they are; rows that share an id are not compared
    with each other.  A column named ``removed_lines`` is replaced, and one named
    ``_text`` is kept.
    """
    none = F.array().cast("array<int>")
    names = [c for c in docs.columns if c != "removed_lines"]
    others = F.struct(*[c for c in names if c != "text"])
    rows = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text", others.alias("row"))
    known = rows.where("doc_id IS NOT NULL AND text <> ''").select("doc_id", "_text", "text")
    gone = _align(_overlaps(stage(_parts(known), "lines"))).where(F.size("gone") > 0)
    gone = gone.groupBy("doc_id", "_text").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("gone")))).alias("removed_lines")
    )
    gone = stage(gone, "repeated-lines")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("removed_lines", i))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return rows.join(gone, ["doc_id", "_text"], "left").select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
        F.coalesce("removed_lines", none).alias("removed_lines"),
    )

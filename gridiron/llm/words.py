"""Words and word sequences of many texts at once, as numpy arrays.

An Arrow column of texts is one buffer of UTF-8 bytes.  The functions here find
the words of all texts in that buffer and give every word, and every run of k
words, a 64-bit name that depends on its bytes alone, so equal words have equal
names in every task without any exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
# Bytes of words that end at white space: everything but blank and \t-\r.
SPACED = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
# Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

# Texts are worked on in slices of about this many bytes; one text is never cut.
SLICE_BYTES = 1 << 20

_BYTE_BASE, _WORD_BASE, _CHECK_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xF1357AEA2E62A9C5
_BYTE_VALUE = np.random.RandomState(7).randint(1, 2**63, 256).astype(np.uint64)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, kept and grown."""

    def __init__(self, base: int):
        self.bases = [base, pow(base, -1, 1 << 64)]
        self.kept = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.kept[0]) < n:
            size = max(n, 2 * SLICE_BYTES)
            for k, base in enumerate(self.bases):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                self.kept[k] = np.multiply.accumulate(steps)
        return self.kept[0][:n], self.kept[1][:n]


_POWERS = {b: _Powers(b) for b in (_BYTE_BASE, _WORD_BASE, _CHECK_BASE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _run_names(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A name for each run ``values[start:end]``, equal for equal runs."""
    up, down = _POWERS[base].upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def name_runs(names: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A name for each run ``names[first:end]`` of names."""
    return _run_names(names, first, end, _WORD_BASE)


@dataclass
class Words:
    """The words of a column of texts, in order."""

    data: np.ndarray  # the bytes of all texts
    start: np.ndarray  # of each word, in data
    end: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry than texts
    text_start: np.ndarray  # of each text, in data; one more entry than texts
    name: np.ndarray  # of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.name))

    def grams(self, k: int, check: bool = False) -> np.ndarray:
        """Names of the k words from each word on; the last k - 1 of the column
        have none.  Those that reach into the next text must be masked with
        ``room() >= k``.  ``check`` gives a second, independent name."""
        n = max(len(self.name) - k + 1, 0)
        at = np.arange(n)
        return _run_names(self.name, at, at + k, _CHECK_BASE if check else _WORD_BASE)

    def stems(self, size: int) -> np.ndarray:
        """Names of the first ``size`` bytes of each word."""
        return _run_names(_BYTE_VALUE[self.data], self.start, np.minimum(self.start + size, self.end), _BYTE_BASE)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offset of each; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, letters: np.ndarray = SPACED, lower: bool = False) -> Words:
    """The words of every text: longest runs of the bytes marked in
    ``letters``; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]  # a word never runs on into the next text
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    name = _run_names(_BYTE_VALUE[data], start, end, _BYTE_BASE)
    return Words(data, start, end, np.searchsorted(start, offsets), offsets, name)


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``size`` bytes of text at most, or
    one text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            stop = max(int(np.searchsorted(total, before + size, "right")), at + 1)
            yield batch.slice(at, stop - at)
            at = stop

"""Byte-level byte-pair encoding as a streaming transducer, and its decoder.

Merging a pair of tokens can depend on text further right, but only through a
chain of ever earlier merges, so a merge list has a longest look-ahead.  It is
computed once from the list.  The encoder then reads a text piece by piece and
emits every token that text beyond the look-ahead can't change; it never holds
more than a bounded stretch of unfinished bytes.  The decoder turns token bytes
into text through a state machine that keeps at most one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from .staging import schema_of
from .words import slices

# The words that byte-level vocabularies are merged within.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Longer stretches that no word of SPLIT crosses, found much faster: text up to
# the next white space, with one blank before it.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
STRETCH = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]")
# No word of SPLIT goes past a single blank between two other characters.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")
PIECE_CHARS = 1 << 16
# Encoded words that a task keeps, to encode each of them once.
KEPT_WORDS = 400_000
# Bytes of one word that are read at a time.
STEP_BYTES = 512
NO_MERGE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes to the right of a token that can decide whether it is final.

    A token ends where it does unless an earlier merge joins its last part to
    what follows; whether that part of the following text exists depends in turn
    on still earlier merges at its own end.  ``taken[x]`` is the longest such
    chain that starts with a merge of x so far, ``inner[t]`` that of the parts
    which end with token t before t was formed.
    """
    taken: dict[str, int] = {}
    inner: dict[str, int] = {}
    for left, right in merges:
        chain = max(inner.get(right, 0), taken.get(right, 0))
        inner[left + right] = chain
        taken[left] = max(taken.get(left, 0), len(right) + chain)
    return max([0, *taken.values(), *inner.values()])


class BytePairEncoder(dict):
    """Maps a stretch of text to its token ids, as packed 32-bit integers."""

    def __init__(self, tokenizer: str):
        """``tokenizer``: the JSON text of a byte-level tokenizer."""
        super().__init__()
        held = json.loads(tokenizer)
        vocab, merges = held["model"]["vocab"], [tuple(m) for m in held["model"]["merges"]]
        letters = byte_letters()
        self.byte_ids = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        # Two ids in one number lead to the merge's rank and the new id in one number.
        self.pairs = {vocab[a] << 32 | vocab[b]: rank << 32 | vocab[a + b] for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in held["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.ahead = lookahead(merges)
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in held["added_tokens"])]))
        for token, k in vocab.items():
            self.token_bytes[k] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for t in held["added_tokens"]:
            self.token_bytes[t["id"]] = t["content"].encode()
        self.lengths = [len(x) for x in self.token_bytes]

    def _merge(self, data: bytes) -> list[int]:
        """Ids of ``data``: the earliest merge first, the leftmost of equals."""
        ids = [self.byte_ids[b] for b in data]
        merge = self.pairs.get
        ranked = [merge(a << 32 | b, NO_MERGE) for a, b in zip(ids, ids[1:])]
        while ranked and (first := min(ranked)) != NO_MERGE:
            i = ranked.index(first)
            ids[i] = first & 0xFFFFFFFF
            del ids[i + 1], ranked[i]
            if i < len(ranked):
                ranked[i] = merge(ids[i] << 32 | ids[i + 1], NO_MERGE)
            if i:
                ranked[i - 1] = merge(ids[i - 1] << 32 | ids[i], NO_MERGE)
        return ids

    def stream(self, data: bytes, step: int = STEP_BYTES) -> Iterator[int]:
        """Ids of one word of any length, read ``step`` bytes at a time."""
        if len(data) <= step:
            yield from self._merge(data)
            return
        held, read = b"", 0
        while read < len(data):
            held += data[read : read + step]
            read += step
            final = len(held) - self.ahead if read < len(data) else len(held)
            done = 0
            for k in self._merge(held):
                if done + self.lengths[k] > final:
                    break
                done += self.lengths[k]
                yield k
            held = held[done:]

    def __missing__(self, stretch: str) -> bytes:
        words = SPLIT.findall(stretch)
        if len(words) > 1:
            ids = b"".join(map(self.__getitem__, words))
        else:
            ids = array("i", self.stream(stretch.encode())).tobytes()
        if len(stretch) <= 64:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a text.  Strings of special tokens become those tokens."""
        out = []
        parts = self.split_special.split(text) if self.split_special else [text]
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
                continue
            at = 0
            while at < len(part):
                cut = SAFE_CUT.search(part, at + PIECE_CHARS)
                stop = cut.start() if cut else len(part)
                out += map(self.__getitem__, STRETCH.findall(part[at:stop]))
                at = stop
        return b"".join(out)


def encode_batches(batches: Iterator[pa.RecordBatch], encoder: BytePairEncoder) -> Iterator[pa.RecordBatch]:
    """Replaces ``text`` with ``token_ids``."""
    for batch in slices(batches):
        packed = [encoder.encode(t) if t else b"" for t in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        names = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), ids], [*names, "token_ids"])


def decode_batches(batches: Iterator[pa.RecordBatch], encoder: BytePairEncoder) -> Iterator[pa.RecordBatch]:
    """Adds ``text``, decoded from ``token_ids``.  Bytes that are no UTF-8 become
    replacement characters."""
    vocabulary = pa.array(encoder.token_bytes, pa.large_binary())
    for batch in batches:
        ids = batch.column("token_ids")
        bytes_of = vocabulary.take(ids.flatten())
        data = bytes_of.buffers()[2]
        data = memoryview(data) if data is not None else memoryview(b"")
        offsets = np.frombuffer(bytes_of.buffers()[1], np.int64) if len(bytes_of) else np.zeros(1, np.int64)
        bounds = offsets[np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])]
        texts = []
        for start, stop in zip(bounds[:-1], bounds[1:]):
            machine = codecs.getincrementaldecoder("utf-8")("replace")
            pieces = [machine.decode(data[at : min(at + PIECE_CHARS, stop)]) for at in range(start, stop, PIECE_CHARS)]
            texts.append("".join([*pieces, machine.decode(b"", True)]))
        yield batch.append_column("text", pa.array(texts, pa.string()))


def load(path: str) -> str:
    """The tokenizer file, read where the job is started and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``token_ids`` in place of ``text``; none for a null text."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(load(path))
    kept = docs.drop("token_ids")
    schema = schema_of(kept.drop("text")).add("token_ids", ArrayType(IntegerType()))
    return kept.mapInArrow(lambda batches: encode_batches(batches, BytePairEncoder(tokenizer.value)), schema)


def decode(tokens: DataFrame, path: str) -> DataFrame:
    """``tokens`` with ``text`` decoded from ``token_ids``."""
    tokenizer = tokens.sparkSession.sparkContext.broadcast(load(path))
    kept = tokens.drop("text")
    return kept.mapInArrow(
        lambda batches: decode_batches(batches, BytePairEncoder(tokenizer.value)), schema_of(kept).add("text", "string")
    )

"""Token counts from a byte-pair vocabulary compiled to a finite-state transducer.

The transducer reads characters, and every transition says by how many tokens the
character changes the count of the text so far, so a count is a sum along a path and
no token is ever made.  Transitions are compiled when a text first needs them.

A state knows how the vocabulary splits text into words, and of the open word all that
later characters can depend on: for each place from which a token may still grow, the
token that ends there and the tokens from there on.  That is enough because a row of
tokens is the encoding of its text exactly if each two neighbours are that of theirs.

A long text is cut into chunks which are read in any order, in different tasks.  A
chunk's map holds the tokens between its first and its last certain word boundary, and
the text before and after these, which stands for the unknown and the last state.  Maps
of neighbouring chunks compose to the map of both, so they are combined pair by pair.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import BytePairEncoder

# Longer texts are cut into chunks of as many characters.
CHUNK_CHARS = 1 << 16
# A task starts compiling anew beyond this many states, so its memory is bounded.
KEPT_STATES = 300_000
WHITE = regex.compile(r"\s")
CONTRACTIONS = {"s", "t", "re", "ve", "m", "ll", "d"}

# A word always starts at a single blank between two other characters.
BOUNDARY = regex.compile(r"(?<=\S) (?=\S)")
LAST_BOUNDARY = regex.compile(r"(?r)(?<=\S) (?=\S)")  # searched from the end

# An open word: each suffix from which a token may grow, the token before it (None at
# the word's start), and the tokens that the word has from there on.
Word = tuple[tuple[bytes, int | None, int], ...]
EMPTY: Word = ((b"", None, 0),)
# A chunk: text before the first boundary, tokens, text from the last one on (None if
# the chunk has no boundary).
ChunkMap = tuple[str, int, str | None]


@cache
def letter_kind(letter: str) -> str:
    if WHITE.match(letter):
        return "white"
    return {"L": "letter", "N": "number"}.get(unicodedata.category(letter)[0], "other")


class State(dict):
    """Leads from a character to the next state and the change in the count.

    ``kind`` is that of the open word's characters; ``'`` is an apostrophe, perhaps with
    a letter ``last``, that may become a contraction.  White space holds its ``last``
    character, which joins the next word if text follows, and its tokens, ``own``.
    """

    __slots__ = ("counter", "kind", "word", "last", "own")

    def __init__(self, counter: TokenCounter, kind: str, word: Word, last: str, own: int):
        super().__init__()
        self.counter, self.kind, self.word, self.last, self.own = counter, kind, word, last, own

    def __missing__(self, letter: str) -> tuple[State, int]:
        self[letter] = found = self.counter.step(self, letter)
        return found


class TokenCounter:
    """Counts the tokens that a byte-level tokenizer would make of a text."""

    def __init__(self, tokenizer: str):
        """``tokenizer``: the tokenizer file's JSON text."""
        self.encoder = BytePairEncoder(tokenizer)
        merged = (pair & 0xFFFFFFFF for pair in self.encoder.pairs.values())
        self.ids = {self.encoder.token_bytes[k]: k for k in (*self.encoder.byte_ids, *merged)}
        self.growing = {token[:n] for token in self.ids for n in range(len(token))}
        self.restart()

    def restart(self) -> None:
        """Forgets all compiled states."""
        self.states: dict[tuple, State] = {}
        self.fits: dict[tuple[int | None, int], bool] = {}
        self.start = self.state("start", EMPTY)

    def state(self, kind: str, word: Word, last: str = "", own: int = 0) -> State:
        key = (kind, word, last, own)
        if key not in self.states:
            self.states[key] = State(self, *key)
        return self.states[key]

    def fit(self, left: int | None, right: int) -> bool:
        """Whether two tokens come back when their text is encoded."""
        if (left, right) not in self.fits:
            pair = [right] if left is None else [left, right]
            data = b"".join(self.encoder.token_bytes[k] for k in pair)
            self.fits[left, right] = list(self.encoder.stream(data)) == pair
        return self.fits[left, right]

    def grow(self, word: Word, text: str) -> tuple[Word, int]:
        """The open word with more text, and the tokens that this adds."""
        added = 0
        for byte in text.encode():
            longer = [(suffix + bytes([byte]), left, n) for suffix, left, n in word]
            token, n = next((self.ids[s], n) for s, left, n in longer if s in self.ids and self.fit(left, self.ids[s]))
            # One token now stands for all n from its start on.
            word = *((s, left, m + 1 - n) for s, left, m in longer if s in self.growing), (b"", token, 0)
            added += 1 - n
        return word, added

    def begin(self, letter: str) -> tuple[State, int]:
        """A new word that starts with this character."""
        word, n = self.grow(EMPTY, letter)
        kind = letter_kind(letter)
        if kind == "white":
            return self.state(kind, word, letter, n), n
        return self.state("'" if letter == "'" else kind, word), n

    def step(self, state: State, letter: str) -> tuple[State, int]:
        """Compiles the transition from ``state`` with this character."""
        if len(self.states) > KEPT_STATES:
            self.restart()
        kind = letter_kind(letter)
        if state.kind == "white" != kind:
            if state.last == " ":
                word, n = self.grow(EMPTY, " " + letter)
                return self.state(kind, word), n - state.own
            after, n = self.begin(letter)
            return after, self.grow(EMPTY, state.last)[1] + n - state.own
        if state.kind == "'":
            tail = state.last + letter
            if tail in CONTRACTIONS:
                apart = self.grow(EMPTY, "'")[1] + self.grow(EMPTY, state.last)[1]
                return self.state("start", EMPTY), self.grow(EMPTY, "'" + tail)[1] - apart
            if any(c.startswith(tail) for c in CONTRACTIONS):
                word, n = self.grow(EMPTY, letter)
                return self.state("'", word, letter), n
            # No contraction: the apostrophe is a word, or the start of one.
            state = self.state("letter" if state.last else "other", state.word)
        if state.kind != kind:
            return self.begin(letter)
        word, n = self.grow(state.word, letter)
        return (self.state(kind, word, letter, n) if kind == "white" else self.state(kind, word)), n

    def count(self, text: str) -> int:
        """Tokens of a text; the string of a special token is one."""
        special = self.encoder.split_special
        total = 0
        for part in special.split(text) if special else [text]:
            if part in self.encoder.special:
                total += 1
                continue
            state = self.start
            for letter in part:
                state, n = state[letter]
                total += n
        return total

    def read_chunk(self, chunk: str) -> ChunkMap:
        """The map of a part of a text whose surroundings are unknown."""
        first = BOUNDARY.search(chunk)
        if first is None:
            return chunk, 0, None
        start, end = first.start(), LAST_BOUNDARY.search(chunk).start()
        return chunk[:start], self.count(chunk[start:end]), chunk[end:]

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together."""
        if left[2] is None:
            return left[0] + right[0], right[1], right[2]
        if right[2] is None:
            return left[0], left[1], left[2] + right[0]
        return left[0], left[1] + self.count(left[2] + right[0]) + right[1], right[2]

    def combine(self, chunks: list[ChunkMap]) -> int:
        """Tokens of the text that these neighbouring chunks make up."""
        while len(chunks) > 1:
            pairs = [self.compose(*chunks[k : k + 2]) for k in range(0, len(chunks) - 1, 2)]
            chunks = pairs + chunks[2 * len(pairs) :]
        before, n, after = chunks[0]
        return self.count(before) + n + self.count(after or "")


@lru_cache(maxsize=1)
def _compiled(tokenizer: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, with the states it has so far."""
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` in place of ``text``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer.  A null text counts as an
    empty one, with no tokens.  Every row is counted by itself, whatever its other
    columns hold; columns of docs with the two new names are replaced.

    Texts of more than ``chunk_chars`` characters are counted chunk by chunk in tasks of
    their own.  Their counts are found again by a digest of the text, so copies and
    missing ids do no harm.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_bytes", "n_tokens")])
    texts = docs.select(others.alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.length("text") > chunk_chars
    key = F.sha2("text", 256).alias("key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _compiled(sent.value)
        for batch in batches:
            found = pa.array([counter.count(t.as_py()) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n_bytes"), found], ["row", "n_bytes", "n_tokens"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("key"), batch.column("text"), strict=True):
                whole = text.as_py()
                for at in range(0, len(whole), chunk_chars):
                    yield pa.RecordBatch.from_pydict({"key": [name.as_py()], "at": [at], "chunk": [whole[at : at + chunk_chars]]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _compiled(sent.value)
        for batch in batches:
            maps = [counter.read_chunk(c.as_py()) for c in batch.column("chunk")]
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
            if maps:
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("at"), *columns], ["key", "at", "before", "n", "after"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _compiled(sent.value)
        for batch in batches:
            found = [counter.combine([(m["before"], m["n"], m["after"]) for m in maps.as_py()]) for maps in batch.column("maps")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.int64())], ["key", "n_tokens"])

    short = texts.where(~is_long)
    short = short.mapInArrow(count, short.select("row", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema)
    chunks = texts.where(is_long).select(key, "text").mapInArrow(cut, "key string, at long, chunk string").hint("rebalance")
    maps = chunks.mapInArrow(read, "key string, at long, before string, n long, after string")
    in_order = F.sort_array(F.collect_set(F.struct("at", "before", "n", "after"))).alias("maps")
    counted = maps.groupBy("key").agg(in_order).mapInArrow(combine, "key string, n_tokens long")
    long = texts.where(is_long).select("row", "n_bytes", key).join(counted, "key").select("row", "n_bytes", "n_tokens")
    return short.union(long).select("row.*", "n_bytes", "n_tokens")

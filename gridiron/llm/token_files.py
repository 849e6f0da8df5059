"""Token ids in binary files that can be read document by document.

A file is a row of independent zstandard frames, each followed in the file's
seek table by its offset, its checksum and the documents it holds:

    frame | frame | ... | table | footer

A frame decompresses to the unsigned 32-bit little-endian ids of whole documents.
The table is one zstandard frame too: for each frame FRAME, then for each
document ENTRY.  The footer gives the table's offset, frames and documents.  A
reader fetches footer and table, then only the frames with documents it wants.

Every task writes files of its own name, and only files named by the manifest
that Spark commits belong to the output, so a repeated task does no harm.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .staging import stage
from .words import slices

FRAME = np.dtype([("offset", "<u8"), ("size", "<u4"), ("crc32", "<u4"), ("n_docs", "<u4")])
ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
FOOTER = np.dtype([("table", "<u8"), ("n_frames", "<u4"), ("n_docs", "<u8"), ("magic", "S8")])
MAGIC = b"TOKSEEK1"
# A frame is closed once it holds this many ids.
FRAME_TOKENS = 1 << 18
# Words whose ids a task keeps, to encode each of them once.
KEPT_WORDS = 100_000
# Put between words that are encoded together.
MARK = "\x01"
WORDS_AT_ONCE = 300
# Texts are encoded in slices of about this many bytes.
ENCODED_BYTES = 1 << 22


class WordEncoder:
    """Packed ids of texts, for tokenizers whose tokens never cross a blank.

    Every different word of a slice of texts is encoded once by the tokenizer;
    the first KEPT_WORDS of a task, mostly the frequent ones, are remembered.
    """

    def __init__(self, tokenizer: str):
        # Spark runs one task per core, so the library's own threads only cost.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, bytes] = {}
        self.mark = self._ids(MARK)
        if len(self.mark) != 1:
            raise ValueError("the tokenizer has no single token for the mark between words")

    def _ids(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Words are encoded in groups, with a mark between them to tell their ids
        apart; those that hold the mark themselves are encoded alone."""
        made = {w: self._ids(w).tobytes() for w in words if MARK in w}
        plain = [w for w in words if MARK not in w]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            group = plain[at : at + WORDS_AT_ONCE]
            ids = self._ids(f" {MARK} ".join(group))
            packed, start = ids.tobytes(), 0
            ends = [*(4 * np.flatnonzero(ids == self.mark)).tolist(), len(packed)]
            for word, end in zip(group, ends, strict=True):
                made[word] = packed[start:end]
                start = end + 4
        return made

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of each text; none for a null."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        listed = coded.dictionary.to_pylist()
        made = self._encode_words([w for w in listed if w not in self.known])
        ids_of = pa.array([made[w] if w in made else self.known[w] for w in listed], pa.large_binary())
        if len(self.known) < KEPT_WORDS:
            self.known |= made
        found = ids_of.take(coded.indices)
        places = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
        ends = np.frombuffer(found.buffers()[1], np.int64)[places].tolist() if len(found) else [0] * len(places)
        data = memoryview(found.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or as a URI."""
    if folder.startswith("file:"):  # also file:/path, as Hadoop writes it
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_file(target: fs.FileSystem, path: str, docs: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Writes (doc_id, packed ids) in order; returns documents and ids written."""
    packer = zstandard.ZstdCompressor(level=3)
    frames, entries, at, held, size = [], [], 0, [], 0
    with target.open_output_stream(path) as out:

        def close_frame() -> None:
            nonlocal at, held, size
            raw = b"".join(held)
            packed = packer.compress(raw)
            out.write(packed)
            frames.append((at, len(packed), zlib.crc32(raw), len(held)))
            at, held, size = at + len(packed), [], 0

        for doc_id, ids in docs:
            entries.append((doc_id or 0, doc_id is not None, len(ids) // 4))
            held.append(ids)
            size += len(ids)
            if size >= 4 * FRAME_TOKENS:
                close_frame()
        if held:
            close_frame()
        listed = np.array(entries, ENTRY)
        out.write(packer.compress(np.array(frames, FRAME).tobytes() + listed.tobytes()))
        out.write(np.array([(at, len(frames), len(entries), MAGIC)], FOOTER).tobytes())
    return len(entries), int(listed["n_tokens"].sum(dtype=np.int64))


def read_file(
    source: fs.FileSystem, path: str, wanted: set[int] | None = None
) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, ids before it in the file, ids) of every document, or of those in
    ``wanted``; frames without any of these are not read."""
    unpacker = zstandard.ZstdDecompressor()
    with source.open_input_file(path) as file:
        end = file.size() - FOOTER.itemsize
        footer = np.frombuffer(file.read_at(FOOTER.itemsize, end), FOOTER)[0]
        if footer["magic"] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        table = unpacker.decompress(file.read_at(end - int(footer["table"]), int(footer["table"])))
        frames = np.frombuffer(table, FRAME, int(footer["n_frames"]))
        entries = np.frombuffer(table, ENTRY, int(footer["n_docs"]), frames.nbytes)
        before = np.cumsum(entries["n_tokens"], dtype=np.int64) - entries["n_tokens"]
        first = 0
        for frame in frames:
            here = range(first, first + int(frame["n_docs"]))
            first = here.stop
            if wanted is not None and not any(entries[k]["has_id"] and int(entries[k]["doc_id"]) in wanted for k in here):
                continue
            raw = unpacker.decompress(file.read_at(int(frame["size"]), int(frame["offset"])))
            if zlib.crc32(raw) != frame["crc32"]:
                raise ValueError(f"{path} is damaged at byte {frame['offset']}")
            ids = np.frombuffer(raw, "<u4")
            for k in here:
                entry = entries[k]
                doc_id = int(entry["doc_id"]) if entry["has_id"] else None
                if wanted is None or doc_id in wanted:
                    start = int(before[k] - before[here.start])
                    yield doc_id, int(before[k]), ids[start : start + int(entry["n_tokens"])]


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encodes ``doc_id`` and ``text``, appends ``end_id`` to each document, and
    writes files to ``folder`` in ascending order of doc_id (rows without one
    first, rows that share one by text).

    ``folder`` is a path or URI that every executor can write to.  Returns the
    manifest: ``part``, ``path``, ``n_docs``, ``n_tokens`` and ``start``, the ids
    in all files before.  A null text gives the end id alone.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(sent.value)
        part = None

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            nonlocal part
            for batch in slices(batches, size=ENCODED_BYTES):
                part = batch.column("part")[0].as_py()
                texts = encoder.encode(batch.column("text"))
                yield from ((k, t + end) for k, t in zip(batch.column("doc_id").to_pylist(), texts, strict=True))

        target, root = _open_folder(folder)
        target.create_dir(root)
        path = f"{root}/{uuid.uuid4().hex}.tokens"
        n_docs, n_tokens = write_file(target, path, encoded())
        if n_docs:
            row = {"part": [part], "path": [path.rpartition("/")[2]], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            yield pa.RecordBatch.from_pydict(row)
        else:
            target.delete_file(path)

    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text", tie.alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    written = ordered.withColumn("part", F.spark_partition_id()).select("part", "doc_id", "text").mapInArrow(
        write, "part long, path string, n_docs long, n_tokens long"
    )
    # One row per file, so the running total is over a small table.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stage(written, "token-manifest").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and
    ``ids_crc32`` of each document, from the files in ``manifest``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = _open_folder(folder)
        for batch in batches:
            for file in batch.to_pylist():
                rows = [
                    (doc_id, file["start"] + before, len(ids), zlib.crc32(ids.tobytes()))
                    for doc_id, before, ids in read_file(source, f"{root}/{file['path']}")
                ]
                columns = [pa.array(list(c), pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = manifest.select("path", "start").repartition(spark.sparkContext.defaultParallelism)
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Each operator applied to the tables of a data folder.

Every function takes (spark, folder) and returns one row per document or page,
with digests of what the operator made instead of the texts themselves.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ..plans.workspace import table_path, work_dir
from . import (
    bpe,
    decontaminate,
    hard_negatives,
    line_dedup,
    near_dedup,
    quality_rules,
    sharding,
    substring_dedup,
    text_search,
    token_counts,
    token_files,
    toxicity,
    url_filter,
)
from .staging import schema_of, stage

SHARDS = 24
# From this score on a document is called toxic.
TOXIC_SCORE = 0.7
# Written after each document in token files.
END_ID = 2
# Documents with more tokens don't fit into a training window.
WINDOW_TOKENS = 512
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
# Hosts with one of these as a part of a name are put on the block list.
LISTED_TERMS = ("adult", "ads", "bets", "casino", "pills", "spam")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, whether it fails the
    fixed base rules, and whether it is kept under its source's own limits."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(docs, keep_text=False).drop("lang", "source")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside passages of benchmark items, with the number
    of items found and a digest of their ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, _table(spark, folder, "benchmark"), keep_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded to byte-level tokens and decoded again: the number
    of tokens, and digests of the ids and of the decoded text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return token_digests(docs)


def token_digests(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """``docs`` without their text, with ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``.  Ids leave the task that made them only if ``keep_ids``
    asks for ``token_ids``."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(bpe.load(_tokenizer("byte_bpe_50k.json")))
    kept = docs.drop("token_ids", "n_tokens", "ids_sha256", "decoded_sha256")
    names = [c for c in kept.columns if c != "text"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.BytePairEncoder(tokenizer.value)
        for batch in bpe.decode_batches(bpe.encode_batches(batches, encoder), encoder):
            ids = batch.column("token_ids")
            written = pa.ListArray.from_arrays(ids.offsets, pc.cast(ids.values, pa.string()))
            joined = pc.binary_join(written, ",")
            sha = [
                pa.array([hashlib.sha256(x.as_buffer() or b"").hexdigest() for x in column])
                for column in (joined, batch.column("text"))
            ]
            counts = pc.cast(pc.list_value_length(ids), pa.int64())
            columns = [*map(batch.column, names), counts, *sha, *[ids] * keep_ids]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = schema_of(kept.drop("text")).add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    if keep_ids:
        schema = schema.add("token_ids", ArrayType(IntegerType()))
    return kept.mapInArrow(digest, schema)


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there, with shards of near-equal
    bytes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    placed, _ = sharding.shard_documents(docs, SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by the longest rule that
    fits, else by the block list of hosts."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    host = url_filter.split_url(F.col("url"))[0]
    named = F.lower(host).rlike(rf"(^|[.-])({'|'.join(LISTED_TERMS)})([.-]|$)")
    listed = pages.where(named).select(host.alias("key")).distinct()
    return url_filter.judge_urls(pages, URL_RULES, listed)


def token_file_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, as read back from the
    token files that the job writes in the order of doc_id."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    target = work_dir(spark, "token-files")
    manifest = token_files.write_tokens(docs, bpe.load(_tokenizer("word_bpe_49k.json")), END_ID, target)
    return token_files.read_tokens(spark, manifest, target)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by shingles of
    four words, and whether it is the one that is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_dedup.near_duplicates(docs, shingle_words=4, percent=80)


def lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages of an earlier document, with the
    indexes of the removed lines."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, with the places of toxic words.  A third
    of all documents, picked by id, is held out: their labels are never used."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    tagger = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_documents(docs, tagger)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "toxic_spans",
    )


def long_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that are left without passages of fifty words or
    more that an earlier document has, as counts and a digest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(docs).drop("kept_text")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more tokens than a
    training window holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, bpe.load(_tokenizer("byte_bpe_50k.json")))
    return counted.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    index = stage(text_search.index_documents(docs), "text-index")
    return text_search.search(docs, index, _table(spark, folder, "benchmark"), n=10)


def negatives_to_learn(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with components in 256ths.  The labels
    of every seventh row are shifted by one first, as if they were mistaken."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    # Components that are no finite number become null, which excludes the row.
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double"))))
    vectors = _table(spark, folder, "embeddings").select("vec_id", shifted.alias("label"), whole.alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)

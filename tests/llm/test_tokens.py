"""Token operators, the tagger and URL lists against references on made-up input."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from gridiron.llm import bpe, token_files, toxicity, url_filter

ODD = ["", " ", "  a  b ", "a<|endoftext|> b", "it's\r\n\t x", "a" * 3000, " " * 900 + "x", "-=" * 1500, "😀é\x1c\x85\xa0 b", "ΣΑΣ İ ß", "a \x01 b\x01c", "\x01"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    pools = ["ab", "the in er an", "éèñ ü😀", " \n\ta\x1c", "'s'llre"]
    return ODD + ["".join(rng.choices(pool, k=rng.choice([5, 60, 700]))) for pool in pools for _ in range(20)]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_library(spark, texts):
    path = _tokenizer("byte_bpe_50k.json")
    expected = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    tokens = bpe.encode(docs, path)
    found = {r["doc_id"]: r["token_ids"] for r in tokens.collect()}
    assert found.pop(-1) == []
    assert found == {k: expected.encode(t, add_special_tokens=False).ids for k, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in bpe.decode(tokens, path).collect()} == {-1: "", **dict(enumerate(texts))}


def test_streaming_in_small_steps_changes_nothing():
    encoder = bpe.BytePairEncoder(bpe.load(_tokenizer("byte_bpe_50k.json")))
    rng = random.Random(9)
    for letters in ("ab", "theinrsao", "-=_*"):
        data = "".join(rng.choices(letters, k=1500)).encode()
        assert list(encoder.stream(data, step=7)) == list(encoder.stream(data, step=1500))


def test_lookahead_follows_chains_of_earlier_merges():
    assert bpe.lookahead([]) == 0
    assert bpe.lookahead([("b", "c"), ("a", "b")]) == 2  # "ab" stands only if no "c" follows


def test_token_files_return_documents_and_notice_damage(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_TOKENS", 10)
    docs = [(k, np.arange(k * 3, dtype="<u4").tobytes()) for k in range(9)] + [(None, b"\1\0\0\0")]
    path = str(tmp_path / "x.tokens")
    local = fs.LocalFileSystem()
    assert token_files.write_file(local, path, docs) == (10, 109)
    assert [(k, ids.tobytes()) for k, _, ids in token_files.read_file(local, path)] == docs
    assert [(k, before, len(ids)) for k, before, ids in token_files.read_file(local, path, {5})] == [(5, 30, 15)]
    damaged = bytearray((tmp_path / "x.tokens").read_bytes())
    damaged[-1] ^= 1
    (tmp_path / "x.tokens").write_bytes(damaged)
    with pytest.raises(ValueError, match="not a token file"):
        list(token_files.read_file(local, path))


def test_written_tokens_are_in_order_of_id(spark, texts, tmp_path):
    tokenizer = bpe.load(_tokenizer("word_bpe_49k.json"))
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").repartition(4)
    manifest = token_files.write_tokens(docs, tokenizer, 2, str(tmp_path / "files"))
    rows = sorted(token_files.read_tokens(spark, manifest, str(tmp_path / "files")).collect())
    library, start = Tokenizer.from_str(tokenizer), 0
    for row, text in zip(rows, [None, *texts], strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents_give_no_token_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_files.write_tokens(docs, bpe.load(_tokenizer("word_bpe_49k.json")), 2, str(tmp_path / "files"))
    assert token_files.read_tokens(spark, manifest, str(tmp_path / "files")).collect() == []


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.RandomState(2)
    gain, step, start = rng.rand(6) * 3, rng.rand(2, 2) + 0.1, rng.rand(2) + 0.1
    first = np.array([True, False, False, False, True, False])
    total, toxic = 0.0, np.zeros(6)
    for k in range(64):
        tags = [(k >> i) & 1 for i in range(6)]
        weight = np.prod([gain[i] ** t * (start[t] if first[i] else step[tags[i - 1], t]) for i, t in enumerate(tags)])
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert np.allclose(toxicity.marginals(gain, first, step, start)[0], toxic / total)


def test_toxic_words_are_found_in_unseen_text(spark):
    # Made-up texts: "grunk" and its forms stand for insults.
    rng = random.Random(4)
    words = [f"plain{k}x" for k in range(80)]
    texts = [" ".join(rng.choices(words, k=60) + ["grunkel", "grunkor"] * (k % 2)) for k in range(240)]
    tagger = toxicity.fit(texts, np.arange(240) % 2, np.ones(240))
    docs = spark.createDataFrame([(1, "plain3x é grunkel plain4x"), (2, "plain3x plain4x"), (3, None), (4, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in toxicity.score_documents(docs, tagger).collect()}
    assert rows[1]["score"] > 0.7 and [tuple(s) for s in rows[1]["toxic_spans"]] == [(10, 17)]
    assert all(rows[k]["score"] < 0.3 and rows[k]["toxic_spans"] == [] for k in (2, 3, 4))


def test_url_lists_are_exact_and_the_longest_rule_wins(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SEGMENT_KEYS", 50)
    monkeypatch.setattr(url_filter, "SEGMENTS_PER_PASS", 3)
    urls = [f"https://H{k}.example.org/p?q" for k in range(600)]
    urls += [None, "no url", "http://a.b.net/x/y#z", "http://b.net/q", "http://b.net", "x://fob.net/x/", "http://h0.example.org/p"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    listed = spark.createDataFrame([(f"h{k}.example.org",) for k in range(0, 600, 7)] + [(None,), ("other",)], "key string")
    rules = [url_filter.Rule("block", "b.net", "/"), url_filter.Rule("allow", "b.net", "/x/")]
    rows = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, listed).collect()}
    assert [rows[k]["verdict"] == "block" for k in range(600)] == [k % 7 == 0 for k in range(600)]
    tail = [(rows[k]["host"], rows[k]["path"], rows[k]["rule"], rows[k]["verdict"]) for k in range(600, 607)]
    assert tail == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("a.b.net", "/x/y", "b.net/x/", "allow"),
        ("b.net", "/q", "b.net/", "block"),
        ("b.net", "", None, "allow"),
        ("fob.net", "/x/", None, "allow"),
        ("h0.example.org", "/p", None, "block"),
    ]


def test_packed_ids_survive_empty_batches():
    encoder = bpe.BytePairEncoder(bpe.load(_tokenizer("byte_bpe_50k.json")))
    batch = pa.RecordBatch.from_pydict({"text": pa.array([None, ""], pa.string())})
    decoded = next(bpe.decode_batches(bpe.encode_batches(iter([batch]), encoder), encoder))
    assert decoded.column("text").to_pylist() == ["", ""]

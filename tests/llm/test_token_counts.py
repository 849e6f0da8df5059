"""Token counts against the tokenizer library, on made-up texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from gridiron.llm import bpe, token_counts

ODD = ["", " ", "  a  b ", "a <|endoftext|> b", "it's\r\n\t x", "'", "''s", " 's 'll 'lx 'r're'v", "\n\n'd", "²½ 3a４ 一〇", "é\x1c\x85\xa0 b 😀", "a" * 700, " " * 300 + "x"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pools = ["ab", "the in er an", "éèñ ü😀一", " \n\ta\x1c", "'s'llre vt", "01 -=", "aAtThHeE "]
    return ODD + ["".join(rng.choices(pool, k=rng.choice([3, 9, 60, 400]))) for pool in pools for _ in range(60)]


def test_counts_equal_the_library_in_whole_texts_and_chunks(path, texts, monkeypatch):
    library, counter = Tokenizer.from_file(path), token_counts.TokenCounter(bpe.load(path))
    expected = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert [counter.count(t) for t in texts] == expected
    for size in (1, 7, 50):
        chunks = [[counter.read_chunk(t[k : k + size]) for k in range(0, max(len(t), 1), size)] for t in texts]
        assert [counter.combine(c) for c in chunks] == expected
    monkeypatch.setattr(token_counts, "KEPT_STATES", 20)
    assert [counter.count(t) for t in texts] == expected


def test_rows_keep_their_columns_whatever_these_hold(spark, path, texts):
    library = Tokenizer.from_file(path)
    rows = [(None, None, "x", 1)] * 2 + [(k % 50, t, "y", k) for k, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, n_tokens long")
    found = token_counts.count_tokens(docs, bpe.load(path), chunk_chars=100)
    assert found.columns == ["doc_id", "key", "n_bytes", "n_tokens"]
    expected = [(k, x, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t, x, _ in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert token_counts.count_tokens(docs.limit(0), bpe.load(path)).collect() == []

"""Ranked search against a plain scan of made-up texts."""

import math
import random
import re
from collections import Counter

from gridiron.llm import text_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, n):
    counts = [(k, Counter(terms(t))) for k, t in docs]
    holders = Counter(t for _, c in counts for t in c)
    n_docs, n_words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scores += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        rows += [(item_id, k, d, -s) for k, (s, _, _, d) in enumerate(sorted(scores)[:n], start=1)]
    return rows


def test_search_finds_what_a_plain_scan_finds(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)] + ["É1", "Ab", "ü"]
    weights = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300])))) for k in range(400)]
    docs += [(k + 1000, docs[5][1]) for k in range(30)]  # equal scores
    docs += [(None, docs[7][1]), (None, None), (2000, ""), (2001, " ,.- "), (3, docs[3][1]), (2002, "w1 " * 5000)]
    items = [(f"i{k}", " ".join(rng.choices(words, k=12))) for k in range(20)]
    items += [("copy", docs[5][1]), ("none", None), ("empty", "-"), ("unknown", "zzz"), (None, "w1 w1 AB é1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items + items[:2], "item_id string, text string")
    expected = sorted(plain_search(docs, items, 10), key=repr)
    monkeypatch.setattr(text_search, "ITEM_BYTES", 700)
    monkeypatch.setattr(text_search, "FIRST_LOOK", 1)
    found = text_search.search(table, text_search.index_documents(table).cache(), asked)
    assert sorted(map(tuple, found.collect()), key=repr) == expected


def test_empty_tables_give_no_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "b c")], "item_id string, text string")
    assert text_search.search(docs, text_search.index_documents(docs), items).collect() == []
    assert text_search.search(docs, text_search.index_documents(docs), items.limit(0)).collect() == []

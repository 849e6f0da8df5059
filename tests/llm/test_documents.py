"""Operators on documents against plain Python over small made-up texts."""

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from gridiron.llm import decontaminate, line_dedup, near_dedup, quality_rules, sharding, substring_dedup

WORDS = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def _texts() -> list[str | None]:
    """Random texts, with copies, near copies, shared passages and odd ones."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(40, 160))) for _ in range(40)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    out += [f"{t}\n{passage}\n{u}" for t, u in zip(out[:8], out[8:16], strict=True)]
    out += out[:5]
    for text in out[5:20]:
        words = text.split(" ")
        for _ in range(2):
            words[rng.randrange(len(words))] = "edited"
        out.append(" ".join(words))
    repeated = "a b " * 90
    return [*out, None, "", " \n\t ", "one", "one two", "ONE two", repeated, repeated + "c", "é\x0bñ " * 60, "x" * 70_000]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # "n_words" clashes with a column that operators add; languages can be null.
    rows = [(k, t, [None, "en"][k % 2], "s", "own") for k, t in enumerate(texts)]
    rows += [(None, "no id at all", None, None, None), (None, texts[0], None, None, None), rows[3]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(rows) -> dict:
    return {r["doc_id"]: r for r in rows if r["doc_id"] is not None}


def _shingles(text: str | None, size: int) -> frozenset:
    words = WORDS.findall((text or "").lower())
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = [_shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in group:  # relabels until nothing changes
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert len(rows) == docs.count()
    found = _by_id(rows)
    assert {k: found[k]["component_id"] for k in found} == dict(enumerate(group))
    assert all(found[k]["n_shingles"] == len(sets[k]) for k in found)
    assert all(found[k]["kept"] == (group[k] == k) for k in found)
    without = {r["n_shingles"]: (r["component_id"], r["kept"]) for r in rows if r["doc_id"] is None}
    assert without == {1: (None, True), len(sets[0]): (0, False)}


def test_near_copies_keep_ids_of_any_size(spark):
    text, other = (" ".join(f"{x}{k}" for k in range(60)) for x in "ab")
    rows = [((1 << 63) - 1, text), (1 << 62, text + " end"), (-(1 << 63), other), (None, text), (None, "no copy"), (None, "no copy")]
    rows += [(42, other), (None, None)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in found if r["doc_id"] is not None) == [
        (-(1 << 63), -(1 << 63), True), (42, -(1 << 63), False), (1 << 62, 1 << 62, True), ((1 << 63) - 1, 1 << 62, False)]
    assert sorted((r["n_shingles"], r["component_id"], r["kept"]) for r in found if r["doc_id"] is None) == [
        (0, None, True), (1, None, True), (1, None, True), (56, 1 << 62, False)]


def test_one_of_near_copies_stays_whatever_their_ids(spark):
    text, other, third = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    rows = [(None, text), (7, text), (3, text + " end"), (3, text + " end"), (None, other), (None, other), (3, third), (5, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    expected = [(3, text + " end"), (None, other), (3, third), (5, ""), (None, None)]
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, expected))


def test_fewest_matches_keeps_likely_pairs():
    least = near_dedup.fewest_matches(0.8)
    assert least == sorted(least) and least[-1] < 0.8 * near_dedup.HASHES
    assert near_dedup.fewest_matches(0.8, miss=0.01)[-1] > least[-1]


def test_long_repeats_equal_brute_force(docs, texts):
    found = _by_id(substring_dedup.remove_repeats(docs).collect())
    seen: dict[tuple, int] = {}
    for k, text in enumerate(texts):
        words = WORDS.findall(text or "")
        gone = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), k) < k:
                gone.update(range(i, i + 50))
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[k]["n_words"], found[k]["n_removed"]) == (len(words), len(gone)), k
        assert found[k]["kept_sha256"] == hashlib.sha256(left.encode()).hexdigest()


def test_benchmark_passages_equal_brute_force(spark, docs, texts, monkeypatch):
    words = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    items = [("a", " ".join(texts[2].split()[5:30])), ("b", "one, TWO"), ("c", None), (None, texts[4]), ("d", ""), ("a", texts[7])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def windows(text):
        w = words.findall((text or "").lower())
        return {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} if w else set()

    for size in (decontaminate.PASS_BYTES, 300):  # in one pass, and in several
        monkeypatch.setattr(decontaminate, "PASS_BYTES", size)
        found = _by_id(decontaminate.find_benchmark(docs, benchmark).collect())
        for k, text in enumerate(texts):
            w, hit, ids = words.findall((text or "").lower()), set(), set()
            for item, passage in items:
                for window in windows(passage):
                    for i in range(len(w) - len(window) + 1):
                        if tuple(w[i : i + len(window)]) == window:
                            hit.update(range(i, i + len(window)))
                            ids |= {item} - {None}
            assert (found[k]["n_words"], found[k]["n_hit"], found[k]["found_items"]) == (len(w), len(hit), sorted(ids))
            assert found[k]["text"] == text


def test_quality_counts_equal_plain_python(docs, texts):
    found = _by_id(quality_rules.judge(docs).collect())
    for k, text in enumerate(texts):
        w = WORDS.findall(text or "")
        triples = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        again = {i + j for i, t in enumerate(triples) if triples.count(t) > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        row = found[k]
        counts = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts
        assert row["base_failed"] == (len(w) < 50 or 100 * len(again) > 50 * len(w))
        assert not (row["base_failed"] and row["kept"])


def test_quality_limits_follow_the_source(spark):
    # Made-up texts: symbols are usual in source "code" and rare in "prose".
    plain = " ".join(f"word{k}" for k in range(60))
    rows = [(k, f"{plain} {'# ' * (30 + k % 7)}", "en", "code") for k in range(60)]
    rows += [(100 + k, f"{plain} {k}", "en", "prose") for k in range(60)] + [(200, f"{plain} {'# ' * 30}", "en", "prose")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rejected = {r["doc_id"] for r in quality_rules.judge(docs).where("NOT kept").collect()}
    assert rejected == {200}


@pytest.mark.parametrize("size", [40, 1000])
def test_quality_limits_reject_junk_at_every_size(spark, size):
    # Made-up texts: three of twenty in source "mixed" are half symbols, none in "clean".
    plain = " ".join(f"word{k}" for k in range(60))
    junk = {k for k in range(size) if k % 20 < 3}
    rows = [(k, f"{plain} {'# ' * 60 if k in junk else k}", "en", "mixed") for k in range(size)]
    rows += [(size + k, f"{plain} {k}", "en", "clean") for k in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality_rules.judge(docs).where("NOT kept").collect()} == junk


def test_limits_are_repeatable_and_near_exact_quantiles(spark):
    rng = random.Random(3)
    rows = [(" ".join("w" * rng.randint(1, 40) for _ in range(60)), "en", None) for _ in range(301)]
    rules = quality_rules.Rules()
    measured = quality_rules.measure(spark.createDataFrame(rows, "text string, lang string, source string"))
    found = [quality_rules.limits(measured.repartition(n), rules).collect() for n in (1, 5)]
    assert found[0] == found[1] and len(found[0]) == 1
    lengths = sorted(len(text.replace(" ", "")) / 60 for text, _, _ in rows)
    low, mid, high = lengths[75], lengths[150], lengths[225]
    limits = found[0][0]
    assert limits["word_length_low"] == pytest.approx(mid - max(3 * (mid - low), 2), abs=0.15)
    assert limits["word_length_high"] == pytest.approx(mid + max(3 * (high - mid), 2), abs=0.15)
    assert (limits["symbol_share_low"], limits["symbol_share_high"]) == (-0.02, 0.02)


@pytest.mark.parametrize(
    ("earlier", "later", "removed"),
    [
        ([1, 2, 3, 4], [1, 9, 3, 4], [0, 2, 3]),
        ([5, 1, 2, 6], [7, 1, 2, 8, 8], [1, 2]),
        ([], [1], []),
        ([1, 2, 3], [3, 9, 1, 2], [0, 2, 3]),  # in another order
        ([1, 2], [2, 1, 1, 9, 2], [0, 1, 2, 4]),  # more than once
    ],
)
def test_repeated_lines_go_wherever_they_stand(spark, earlier, later, removed):
    rows = [(k, "\n".join(f"{n} " * 8 for n in lines)) for k, lines in enumerate([earlier, later])]
    found = _by_id(line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert (found[0]["removed_lines"], found[1]["removed_lines"]) == ([], removed)


@pytest.mark.parametrize("most_lines", [12, 150])  # of one part and of several
def test_removed_lines_equal_brute_force(spark, most_lines):
    rng = random.Random(5)
    kinds = ["", " ", "a", "b c", "d e f", "g h i j", "k l m n o p q r s"]
    if most_lines > 12:
        kinds += [f"m{k} n" for k in range(20)]
    texts = ["\n".join(rng.choices(kinds, k=rng.randint(1, most_lines))) for _ in range(60 if most_lines < 99 else 12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = _by_id(line_dedup.remove_repeated_lines(docs).collect())
    seen: set[tuple] = set()
    for k, text in enumerate(texts):
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.split()]
        runs = [full[i:j] for i in range(len(full)) for j in range(i + 1, len(full) + 1)]
        runs = {tuple(r): tuple(lines[i] for i in r) for r in runs if sum(len(lines[i].split()) for i in r) >= 8}
        gone = sorted({i for r, passage in runs.items() if passage in seen for i in r})
        assert found[k]["removed_lines"] == gone, k
        assert found[k]["text"] == "\n".join(line for i, line in enumerate(lines) if i not in gone)
        seen.update(runs.values())


def test_alignment_keeps_the_order_of_both():
    a, b = [1, 2, 3, 4, 5, 6], [4, 1, 2, 9, 3, 5, 5]
    assert line_dedup.patience_diff(a, b) == [(0, 1), (1, 2), (2, 4)]
    # Aligned again, lines 4 and 5 go too: one stands elsewhere, one is there twice.
    assert line_dedup.repeated_lines(a, b, [8, 4, 4, 8, 4, 8, 8]) == [0, 1, 2, 5, 6]


def test_columns_named_like_inner_ones_are_kept(spark):
    rows = [(1, "a b c d e f g h", 5, 6, 7), (2, "a b c d e f g h", 5, 6, 7)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, _text int, row int, first int"))
    assert sorted(found.collect()) == [(1, "a b c d e f g h", 5, 6, 7, []), (2, "", 5, 6, 7, [0])]


def test_repeated_lines_go_from_the_later_document(spark, docs):
    block = "this passage of two lines\nhas more than eight words"
    rows = [(3, f"own end\n{block}\nlast"), (1, f"start\n{block}"), (2, "start\nother"), (4, block), (None, block), (5, None), (6, "")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["text"], tuple(r["removed_lines"])) for r in found} == {
        (1, f"start\n{block}", ()),
        (2, "start\nother", ()),
        (3, "own end\nlast", (1, 2)),
        (4, "", (0, 1)),
        (None, block, ()),
        (5, None, ()),
        (6, "", ()),
    }
    assert line_dedup.remove_repeated_lines(docs).count() == docs.count()


def test_shards_are_level_and_gapless(docs):
    docs = docs.where("text IS NULL OR length(text) < 70000")  # which fills a shard alone
    placed, slot_map = sharding.shard_documents(docs, 5)
    rows = placed.collect()
    assert len(rows) == docs.count()
    for shard in range(5):
        places = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))
    known = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in rows:
        if r["doc_id"] is not None:
            data = (known[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    loads = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(5)]
    assert min(loads) * 1.1 > max(loads)

    grown, newer = sharding.shard_documents(docs, 6, slot_map)
    old = {r["virtual_slot"]: r["shard"] for r in slot_map.collect()}
    new = {r["virtual_slot"]: r["shard"] for r in newer.where("version = 1").collect()}
    assert old.keys() == new.keys() and {r["shard"] for r in grown.collect()} == set(range(6))
    used = {r["virtual_slot"] for r in rows}
    assert sum(old[k] != new[k] for k in used) < len(used) / 2


@pytest.mark.parametrize(
    "operator",
    [
        near_dedup.near_duplicates,
        substring_dedup.remove_repeats,
        quality_rules.judge,
        line_dedup.remove_repeated_lines,
        lambda docs: decontaminate.find_benchmark(docs, docs.withColumnRenamed("doc_id", "item_id")),
        lambda docs: sharding.shard_documents(docs, 3)[0],
    ],
)
def test_no_documents_give_no_rows(empty, operator):
    assert operator(empty).collect() == []

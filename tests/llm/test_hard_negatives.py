"""Hard negatives against a comparison of all made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from gridiron.llm import hard_negatives


def plain_negatives(rows, every, positives=5, negatives=3):
    rows = [r for r in rows if None not in r and None not in r[2]]
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), k, other) for k, other, v in rows if k != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(anchor, positive, n, k, -score, -s) for n, (s, k, _) in enumerate(fits[:negatives], start=1)]
    return sorted(out)


def test_intervals_hold_every_score():
    rng = np.random.RandomState(5)
    vectors = np.floor(rng.randn(300, 128) * rng.choice([0, 1, 300], (300, 1))).astype(np.int64)
    least, most = hard_negatives.intervals(vectors[:40].astype(float), *hard_negatives.make_codes(vectors))
    scores = vectors[:40] @ vectors.T
    assert (least <= scores).all() and (scores <= most).all()
    assert np.median(most - least) < 0.3 * np.abs(scores).max()


def test_mined_rows_equal_those_of_all_pairs(spark, monkeypatch):
    rng = np.random.RandomState(6)
    centres = rng.randn(12, 70)
    vectors = np.floor(40 * (centres[rng.randint(0, 12, 500)] + 0.4 * rng.randn(500, 70))).astype(int)
    rows = [(k, int(rng.randint(0, 4)), v.tolist()) for k, v in enumerate(vectors)]
    rows += [(500 + k, k % 4, rows[20][2]) for k in range(40)]  # copies score alike
    rows += [(600, None, rows[0][2]), (601, 1, None), (602, 1, [1, None]), (603, 1, [0] * 70), (604, 2, rows[0][2][:30])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<int>, of string").repartition(3)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_every_block_of_anchors_meets_every_block_of_rows_in_many_tasks(spark, monkeypatch):
    vectors = np.floor(50 * np.random.RandomState(7).randn(300, 64)).astype(int)
    rows = [(k, k % 3, v.tolist()) for k, v in enumerate(vectors)]
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    settings = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        table = spark.createDataFrame(rows, "vec_id long, label int, vector array<int>")
        found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

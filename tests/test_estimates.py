"""Approximate reports, ratings and the kick model against exact answers."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridiron.operators.games import field_goals
from gridiron.plans.workspace import workspace
from gridiron.reports import kicking, passing, ratings


@pytest.fixture(scope="module")
def plays(spark, sf001):
    return workspace(spark, sf001).plays


def test_approx_distinct_passers(plays):
    got = {r["year"]: r["approx_passers"] for r in passing.approx_distinct_passers(plays).collect()}
    exact = {
        r["year"]: r["n"]
        for r in plays.filter(F.col("playtype").isin("PASS", "INTERCEPTION") & (F.col("qb") != ""))
        .groupBy("year").agg(F.countDistinct("qb").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_approx_kick_distance_quantiles(plays):
    fgs = field_goals(plays)
    rows = kicking.approx_kick_distance_quantiles(fgs).collect()
    for r in rows:
        dists = sorted(
            x["d"] for x in fgs.filter(F.col("isgoalgood") == r["isgoalgood"])
            .select(F.col("kickdistance").try_cast("int").alias("d")).dropna().collect()
        )
        assert r["n"] == len(dists)
        for q, value in [(0.5, r["p50"]), (0.9, r["p90"])]:
            ranks = [i for i, d in enumerate(dists, start=1) if d == value]
            assert ranks and min(abs(k - q * len(dists)) for k in ranks) <= 0.01 * len(dists) + 1


def test_approx_top_ball_carriers(plays):
    got = passing.approx_top_ball_carriers(plays).collect()
    counts = {
        r["offensiveplayer"]: r["n"]
        for r in plays.filter((F.col("playtype") == "RUN") & (F.col("offensiveplayer") != ""))
        .groupBy("offensiveplayer").agg(F.count("*").alias("n")).collect()
    }
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    names = {r["player"] for r in got}
    assert len(got) <= 10
    assert all(abs(r["approx_runs"] - counts[r["player"]]) <= 0.01 * counts[r["player"]] for r in got)
    assert {p for p, n in counts.items() if n >= 1.02 * tenth} <= names
    assert all(counts[p] >= 0.98 * tenth for p in names)


def test_team_margin_ratings_minimise_squares(plays):
    got = {r["team"]: r["rating"] for r in ratings.team_margin_ratings(plays).collect()}
    games = (plays.filter(F.col("hometeam") != F.col("awayteam"))
             .select("game", "hometeam", "awayteam", "hometeamscore", "awayteamscore")
             .distinct().collect())
    teams = sorted({g["hometeam"] for g in games} | {g["awayteam"] for g in games})
    assert sorted(got) == teams
    idx = {t: i for i, t in enumerate(teams)}
    x = np.zeros((len(games), len(teams)))
    y = np.zeros(len(games))
    for k, g in enumerate(games):
        x[k, idx[g["hometeam"]]], x[k, idx[g["awayteam"]]] = 1, -1
        y[k] = g["hometeamscore"] - g["awayteamscore"]
    best, *_ = np.linalg.lstsq(x, y, rcond=None)
    mine = np.array([got[t] for t in teams])
    assert abs(np.sum((x @ mine - y) ** 2) - np.sum((x @ best - y) ** 2)) <= 1e-6 * max(1, np.sum(y**2))
    assert abs(mine.sum()) < 1e-6  # one connected group of teams here


def test_ratings_of_any_number_of_teams_are_solved_alike(spark):
    # Made-up results; the last two teams met nobody else.
    met = [("A", "B", 7), ("B", "C", 3), ("C", "A", -10), ("D", "A", 21), ("C", "D", 4), ("E", "D", -6), ("X", "Y", 5)]
    rows = [(f"g{k}", home, away, max(m, 0), max(-m, 0)) for k, (home, away, m) in enumerate(met)]
    games = spark.createDataFrame(rows, "game string, hometeam string, awayteam string, hometeamscore int, awayteamscore int")
    dense = {r["team"]: (r["rating"], r["games"]) for r in ratings.team_margin_ratings(games).collect()}
    steps = {r["team"]: (r["rating"], r["games"]) for r in ratings.team_margin_ratings(games, dense_teams=1).collect()}
    assert set(steps) == set("ABCDEXY")
    assert all(steps[t] == pytest.approx(dense[t], abs=1e-6) for t in dense)


def test_fg_success_model(plays):
    fgs = field_goals(plays)
    model = {r["distance"]: r["p_make"] for r in ratings.fg_success_model(fgs).collect()}
    assert sorted(model) == list(range(15, 71))
    values = [model[d] for d in range(15, 71)]
    assert all(0.0 <= v <= 1.0 for v in values)
    assert all(a >= b for a, b in zip(values, values[1:]))
    kicks = [(r["d"], r["isgoalgood"]) for r in fgs.select(
        F.col("kickdistance").try_cast("int").alias("d"), "isgoalgood").dropna().collect()]
    rate = sum(g for _, g in kicks) / len(kicks)

    def p(d):
        return model[min(max(d, 15), 70)]

    def loss(prob, good):
        prob = min(max(prob, 1e-12), 1 - 1e-12)
        return -math.log(prob if good else 1 - prob)

    in_range = [(d, g) for d, g in kicks if 15 <= d <= 70]
    assert sum(loss(p(d), g) for d, g in in_range) <= sum(loss(rate, g) for d, g in in_range)


def test_fg_success_model_without_kicks(plays):
    model = ratings.fg_success_model(field_goals(plays).limit(0))
    assert model.columns == ["distance", "p_make"]
    assert model.count() == 0

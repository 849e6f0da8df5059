"""Kick chances and mended salaries, on made-up plays and lines."""

import numpy as np
import pytest

from gridiron.reports import kick_chances
from gridiron.reports.payroll import player_stints
from gridiron.sources.salaries import clean_salaries, mend_salaries

from test_reports import as_set, kick, play, plays_df


def test_chances_never_rise_with_distance(spark):
    # From 30 yards 1 of 2 is good and from 40 all 2, so both distances share a chance of 3/4.
    plays = [kick(True, kickdistance="20", qb="A"), kick(True, kickdistance="30", qb="A"),
             kick(False, kickdistance="30", qb=""), kick(True, kickdistance="40", qb="B"),
             kick(True, kickdistance="40", qb="B"), kick(None, kickdistance="60", qb="C"), kick(True, kickdistance="", qb="C")]
    team = plays_df(spark, plays).first()["offense"]
    assert as_set(kick_chances.kicker_skill(plays_df(spark, plays))) == [
        ("A", team, 2, 2, 1.75, 2 / 1.75), ("B", team, 2, 2, 1.5, 2 / 1.5), ("C", team, 1, 0, 0.0, None)]
    assert as_set(kick_chances.kicker_skill(plays_df(spark, []))) == []


def _effect(games, picked):
    """Effect of trailing over the picked games, straight from its definition."""
    kicks = np.concatenate([games[i] for i in picked])
    gaps = []
    for band in (0, 1):
        inside, outside = (kicks[(kicks[:, 0] == band) & (kicks[:, 1] == s), 2] for s in (1, 0))
        if len(inside) and len(outside):
            gaps += list(inside - outside.mean())
    return np.mean(gaps)


def test_interval_equals_that_of_redrawn_games(spark):
    rng = np.random.default_rng(5)
    games = [np.column_stack([rng.integers(0, 2, n), rng.random(n) < 0.4, rng.random(n) < 0.8]).astype(int)
             for n in rng.integers(1, 6, 120)]
    plays = [kick(bool(good), game=f"g{i}", kickdistance=["25", "44"][band], quarter=1, offensescore=0, defensescore=7 if losing else 0)
             for i, game in enumerate(games) for band, losing, good in game]
    plays += [kick(True, offensescore=None), kick(True, kickdistance="x")]
    found = {r["situation"]: r for r in kick_chances.pressure_effect(plays_df(spark, plays)).collect()}
    assert sorted(found) == ["losing", "tied"]
    row = found["losing"]
    assert row["kicks"] == sum(g[:, 1].sum() for g in games)
    assert row["effect"] == pytest.approx(_effect(games, range(len(games))))
    assert row["effect"] == pytest.approx(row["made"] / row["kicks"] - row["expected"])
    redrawn = [_effect(games, rng.integers(0, len(games), len(games))) for _ in range(4000)]
    low, high = np.percentile(redrawn, [2.5, 97.5])
    assert abs(row["low"] - low) < (high - low) / 10 and abs(row["high"] - high) < (high - low) / 10


def test_salaries_are_mended_once_or_quarantined(spark):
    lines = ["name,pos,team,salary,year", "A.One,k,TA,$1,200000,2005\r", " A.One , K ,TA,1200000,2005", "B.Two,QB,TB,N/A,2005",
             "B.Two,QB,TB,,2005", "C.Cut,QB,TB,5", "D.Odd,XX,TA,5,2005", "E.Year,QB,TA,5,05x", "F.Six,QB,TA,1,2,2005", "a.one,K,TA,$7.5,2005"]
    mended = mend_salaries(spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string"))
    assert as_set(clean_salaries(mended)) == [
        ("f", 1, "A.One", "K", "TA", 1200000.0, 2005, 2), ("f", 3, "B.Two", "QB", "TB", None, 2005, 2), ("f", 9, "a.one", "K", "TA", 7.5, 2005, 1)]
    assert sorted(r["line_no"] for r in mended.where("NOT good").collect()) == [0, 5, 6, 7, 8]


def test_a_missing_season_ends_a_stint(spark):
    def seen(year, team="TA", **names):
        return play(**{"offense": team, "year": year, "qb": "", "offensiveplayer": "", **names})

    plays = [seen(2003, qb="A", offensiveplayer="A"), seen(2004, qb="A"), seen(2006, offensiveplayer="A"), seen(2006, team="TB", qb="A"),
             seen(None, qb="A"), seen(2005, team="", qb="A"), seen(2005, qb=None)]
    paid = spark.createDataFrame([("A", "TA", 5.0, 2004), ("A", "TA", 2.5, 2004), ("A", "TB", None, 2007), ("B", "TA", 1.0, 2005)],
                                 "name string, team string, salary float, year int")
    assert as_set(player_stints(plays_df(spark, plays), paid)) == [
        ("A", "TA", 2003, 2004, 2, 7.5, False), ("A", "TA", 2006, 2006, 1, None, True),
        ("A", "TB", 2006, 2007, 1, None, True), ("B", "TA", 2005, 2005, 0, 1.0, False)]

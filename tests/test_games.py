"""Last play, inferred results and play ids on games made up for the test."""

import pytest
from gridiron.plans.build import ingest

from helpers import line_a, raw_files, raw_lines

KICKOFF = "K.Boot kicks 65 yards from TA 35 to end zone."


def results_of(spark, values):
    run = ingest(raw_lines(spark, values), persist=False)
    return {r["game"]: r for r in run.results.collect()}, run


@pytest.mark.parametrize(
    "desc, offense, defense, own, other, winner, home, away",
    [
        ("(:05) Q.Arm kneels.", "TB", "TA", "21", "17", "TB", 21, 17),
        ("(:05) Q.Arm pass incomplete to R.Hand.", "TA", "TB", "17", "21", "TB", 21, 17),
        ("(:02) K.Boot 30 yard field goal is GOOD.", "TA", "TB", "20", "20", "TA", 20, 23),
        ("(:02) L.Legs up the middle Touchdown.", "TB", "TA", "20", "20", "TB", 27, 20),
        ("END GAME", "TB", "TA", "20", "20", "TB", 23, 20),
        ("(:02) K.Boot 30 yard field goal is GOOD.", "TA", "TB", "19", "20", "TB", 20, 19),
    ],
)
def test_outcomes(spark, desc, offense, defense, own, other, winner, home, away):
    values = [
        line_a(KICKOFF),
        line_a(desc, quarter="4", minutes="0", seconds="2", offense=offense, defense=defense,
               own=own, other=other),
    ]
    results, _ = results_of(spark, values)
    r = results["20050911_TA@TB"]
    assert (r["winner"], r["hometeamscore"], r["awayteamscore"]) == (winner, home, away)


def test_true_game_order(spark):
    late = line_a("(:45) L.Legs up the middle.", quarter="4", minutes="0", seconds="45",
                  own="10", other="3")
    early = line_a("(2:10) L.Legs up the middle.", quarter="4", minutes="2", seconds="10",
                   own="3", other="10")
    for values in ([early, late], [late, early]):
        results, _ = results_of(spark, values)
        assert results["20050911_TA@TB"]["winner"] == "TA"
    overtime = line_a("(9:00) L.Legs up the middle.", quarter="5", minutes="-9", seconds="0",
                      own="3", other="10")
    earlier_ot = line_a("(12:00) L.Legs up the middle.", quarter="5", minutes="-3",
                        seconds="0", own="10", other="3")
    results, _ = results_of(spark, [late, overtime, earlier_ot])
    assert results["20050911_TA@TB"]["winner"] == "TB"


def test_equal_clock_goes_to_highest_playid(spark):
    a = line_a("(:00) L.Legs up the middle.", quarter="4", minutes="0", seconds="0",
               own="10", other="3")
    b = line_a("END GAME", quarter="4", minutes="0", seconds="0", own="3", other="10")
    results, run = results_of(spark, [a, b])
    assert results["20050911_TA@TB"]["winner"] == "TB"


def test_unfinished_game_dropped(spark):
    values = [
        line_a(KICKOFF, game="20050911_TA@TB"),
        line_a("END GAME", game="20050911_TA@TB", quarter="4", minutes="0", seconds="0"),
        line_a(KICKOFF, game="20050918_TC@TD"),
        line_a("END QUARTER 3", game="20050918_TC@TD", quarter="3", minutes="15", seconds="0"),
    ]
    results, run = results_of(spark, values)
    assert set(results) == {"20050911_TA@TB"}
    assert {r["game"] for r in run.plays.collect()} == {"20050911_TA@TB"}
    assert run.plays.count() == 2


def test_play_ids_across_files(spark):
    files = {
        "2005_week02.csv": ["header", line_a(KICKOFF), line_a(KICKOFF)],
        "2005_late.csv": ["header", line_a(KICKOFF)],
        "noprefix.csv": [line_a(KICKOFF)],
    }
    run = ingest(raw_files(spark, files), persist=False)
    ids = {(r["file_name"], r["line_no"]): r["playid"] for r in run.kept.collect()}
    assert ids == {
        ("2005_late.csv", 2): "2005_00000000",
        ("2005_week02.csv", 2): "2005_00000001",
        ("2005_week02.csv", 3): "2005_00000002",
        ("noprefix.csv", 1): "noprefix.csv_00000000",
    }

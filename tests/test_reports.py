"""Report boundaries on plays made up for the test."""

import pytest

from gridiron.operators.games import field_goals
from gridiron.reports import kicking, passing, payroll, scoring
from gridiron.schemas import PLAYS_COLUMNS, PLAYS_SCHEMA, SALARIES_SCHEMA
from gridiron.sources.salaries import read_salaries

BASE = dict(
    game="20050911_TA@TB", quarter=1, gameminutes=50, gameseconds=0, offense="TA", defense="TB",
    down=1, yardstogo=10, yardline=50, playdesc="(1:00) L.Legs up the middle.", offensescore=0,
    defensescore=0, year=2005, qb="", offensiveplayer="", defensiveplayer1="",
    defensiveplayer2="", penalty=False, fumble=False, incomplete=False, isgoalgood=False,
    playtype="RUN", hometeam="TB", awayteam="TA", dateplayed="20050911", playid="x",
    touchdown=False, kickdistance="", winner="TB", hometeamscore=10, awayteamscore=7,
)

_counter = [0]


def play(**changes):
    _counter[0] += 1
    row = dict(BASE, playid=f"2005_{_counter[0]:08d}", **changes)
    return tuple(row[c] for c in PLAYS_COLUMNS)


def plays_df(spark, rows):
    return spark.createDataFrame(rows, PLAYS_SCHEMA)


def kick(good, **changes):
    return play(playtype="FIELDGOAL", isgoalgood=good, qb=changes.pop("qb", "K.Boot"), **changes)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_third_down_mix(spark):
    rows = [play(down=3, yardstogo=7, playtype="PASS")] + [play(down=1, yardstogo=7)] * 3
    rows += [play(down=3, yardstogo=40), play(down=3, yardstogo=41), play(down=3, yardstogo=None)]
    got = as_set(passing.third_down_mix(plays_df(spark, rows)))
    assert got == sorted([("PASS", 7, 3, 1, 4, 25.0), ("RUN", 40, 3, 1, 1, 100.0)], key=repr)


def test_passer_splits_thresholds(spark):
    def passes(qb, n_complete, n_incomplete, **changes):
        return ([play(playtype="PASS", qb=qb, incomplete=False, **changes)] * n_complete
                + [play(playtype="PASS", qb=qb, incomplete=True, **changes)] * n_incomplete)
    rows = []
    for qb, extra in [("A.Keep", 396), ("B.Short", 395)]:
        rows += passes(qb, extra // 2, extra - extra // 2)
        rows += passes(qb, 1, 1, quarter=4, offensescore=7, defensescore=7)  # level counts as ahead
        rows += passes(qb, 1, 1, quarter=4, offensescore=0, defensescore=7)
    rows += passes("C.Empty", 300, 100) + passes("C.Empty", 1, 1, quarter=4, offensescore=9)
    rows += [play(playtype="INTERCEPTION", qb="A.Keep")] * 10
    got = passing.passer_splits(plays_df(spark, rows)).collect()
    assert [r["qb"] for r in got] == ["A.Keep"]
    r = got[0]
    assert (r["ovrcomp"], r["ovrincomp"], r["4thwcomp"], r["4thwincomp"]) == (200, 200, 1, 1)
    assert r["cpoverall"] == 0.5 and r["cp4thl"] == 0.5


def test_kicker_careers(spark):
    rows = [kick(True, qb="A.Leg", quarter=1)] * 60 + [kick(False, qb="A.Leg", quarter=2)] * 40
    rows += [kick(True, qb="B.Leg")] * 60 + [kick(False, qb="B.Leg")] * 39
    rows += [kick(True, qb="C.Perfect")] * 150
    rows += [play(qb="A.Leg", quarter=4, gameminutes=1), play(qb="A.Leg", quarter=4, gameminutes=0)]
    df = plays_df(spark, rows)
    careers = kicking.kicker_careers(df).collect()
    assert [tuple(r) for r in careers] == [("A.Leg", 60, 40, 0.6, 180, 2005)] * 3
    late = kicking.late_game_kicker_careers(df).collect()
    assert [tuple(r) for r in late] == [("A.Leg", 60, 40, 0.6, 180)] * 2


def test_fg_situations_and_distances(spark):
    rows = [kick(True, quarter=1, offensescore=0, defensescore=m, kickdistance=d)
            for m, d in [(4, "34"), (3, "35"), (1, "035"), (0, "20"), (-1, "21")]]
    rows += [kick(False, quarter=2, kickdistance="")]
    rows += [kick(True, quarter=3, offensescore=None, kickdistance="60"),
             kick(True, quarter=3, kickdistance="61")]
    fgs = field_goals(plays_df(spark, rows))
    assert as_set(kicking.fg_by_quarter(fgs)) == sorted([(5, 5, 1.0, 1), (2, 2, 1.0, 3)], key=repr)
    assert as_set(kicking.fg_by_quarter_losing(fgs)) == [(3, 3, 1.0, 1)]
    assert as_set(kicking.fg_by_quarter_clutch(fgs)) == [(2, 2, 1.0, 1)]
    assert as_set(kicking.fg_by_quarter_tied(fgs)) == sorted([(1, 1, 1.0, 1), (1, 1, 1.0, 3)], key=repr)
    assert as_set(kicking.fg_by_quarter_winning(fgs)) == [(1, 1, 1.0, 1)]
    assert as_set(kicking.clutch_fg_by_distance(fgs)) == sorted(
        [(1, 1, 1.0, 1, "35"), (1, 1, 1.0, 1, "035")], key=repr)
    bands = {(r["band"], r["isgoalgood"]): r["made"] for r in kicking.fg_distance_bands(fgs).collect()}
    assert bands == {("kick20", True): 1, ("kick30", True): 1, ("kick40", True): 3,
                     ("kick60", True): 1, ("kickp", True): 1}
    board = {(r["situation"], r["quarter"]) for r in kicking.fg_situation_board(fgs).collect()}
    assert board == {("all", 1), ("all", 3), ("losing", 1), ("clutch", 1), ("tied", 1),
                     ("tied", 3), ("winning", 1)}


def test_best_pressure_kickers(spark):
    pressure = dict(quarter=4, gameminutes=0, offensescore=7, defensescore=9)
    rows = [kick(True, qb="A.Three", **pressure)] * 3 + [kick(False, qb="A.Three", **pressure)]
    rows += [kick(True, qb="B.Two", **pressure)] * 2
    rows += [kick(True, qb="C.Two", **pressure)] * 2 + [kick(False, qb="C.Two", **pressure)]
    for year in (2001, 2002, 2009, 2010):
        rows += [kick(True, qb=f"Y.{year}", year=year, **pressure)] * 3
    fgs = field_goals(plays_df(spark, rows))
    best = [r["qb"] for r in kicking.best_pressure_kickers(fgs).collect()]
    assert best[-1] == "A.Three" and set(best) == {"A.Three", "Y.2001", "Y.2002", "Y.2009", "Y.2010"}
    era = {r["qb"] for r in kicking.best_pressure_kickers_era(fgs).collect()}
    assert era == {"A.Three", "Y.2002", "Y.2009"}


def test_points(spark):
    rows = [play(game="g1", hometeamscore=10, awayteamscore=7, playtype="RUN", touchdown=True),
            play(game="g1", hometeamscore=10, awayteamscore=7, playtype="FIELDGOAL", isgoalgood=True),
            play(game="g2", hometeamscore=10, awayteamscore=7, playtype="EXTRAPOINT", isgoalgood=True,
                 year=2001),
            play(game="g2", hometeamscore=10, awayteamscore=7, playtype="PUNT", touchdown=True,
                 year=2010)]
    df = plays_df(spark, rows)
    assert as_set(scoring.points_by_source(df)) == [(34, 6, 4)]
    assert as_set(scoring.points_by_source_era(df)) == [(34, 6, 6, 0, 0, 4)]
    assert scoring.points_by_source(df.limit(0)).count() == 0
    assert scoring.points_by_source_era(df.filter("year > 2050")).count() == 0


def test_payroll(spark):
    rows = [("K.A", "K", "TA", 100.0, 2005), ("K.B", "K", "TA", None, 2005),
            ("K.C", " K", "TA", 50.0, 2005), ("Q.A", "QB", "TB", 300.0, 2006)]
    salaries = spark.createDataFrame(rows, SALARIES_SCHEMA)
    assert as_set(payroll.kicker_payroll(salaries)) == [(100.0, 2, 50.0)]
    by_pos = {r["pos"]: tuple(r) for r in payroll.payroll_by_position(salaries).collect()}
    assert by_pos["K"] == (100.0, "K", 1, 100.0)
    assert as_set(payroll.skill_position_payroll(salaries.filter("pos = 'P'"))) == [(None, 0, None)]
    names = spark.createDataFrame([("K.A",), ("K.A",), ("K.B ",)], "name string")
    assert [r["name"] for r in payroll.salary_history(salaries, names).collect()] == ["K.A"]


def test_fourth_down_choices(spark):
    rows = [play(down=4, yardstogo=2, playtype="PUNT"), play(down=4, yardstogo=2, playtype="RUN"),
            play(down=4, yardstogo=2, playtype="FIELDGOAL"), play(down=4, yardstogo=2, playtype="KICKOFF"),
            play(down=3, yardstogo=2, playtype="RUN"), play(down=4, yardstogo=11, playtype="RUN"),
            play(down=4, yardstogo=0, playtype="RUN")]
    got = [tuple(r) for r in passing.fourth_down_choices(plays_df(spark, rows)).collect()]
    assert got == [(2, 3, 1, 1, 1, 1 / 3)]


def test_comeback_wins(spark):
    # Home trails 7-10 entering the fourth quarter and wins; the second game is
    # level then, and the third is won by the team that led.
    rows = [play(game="g1", quarter=3, gameminutes=20, offense="TB", offensescore=7, defensescore=3,
                 winner="TB", year=2004),
            play(game="g1", quarter=4, gameminutes=15, gameseconds=0, offense="TA",
                 offensescore=10, defensescore=7, winner="TB", year=2005),
            play(game="g1", quarter=4, gameminutes=2, offense="TB", offensescore=7,
                 defensescore=10, winner="TB", year=2005),
            play(game="g2", quarter=4, gameminutes=15, offense="TA", offensescore=3,
                 defensescore=3, winner="TA"),
            play(game="g3", quarter=4, gameminutes=15, offense="TA", offensescore=9,
                 defensescore=3, winner="TA")]
    got = [tuple(r) for r in scoring.comeback_wins(plays_df(spark, rows)).collect()]
    assert got == [("g1", 2005, "TB", 3, "TB")]


def test_kicker_pressure_splits(spark):
    pressure = dict(quarter=4, gameminutes=0, offensescore=10, defensescore=12)
    rows = [kick(True, qb="K.Boot")] * 8 + [kick(False, qb="K.Boot")] * 2
    rows += [kick(True, qb="K.Boot", **pressure), kick(True, qb="K.Boot", **pressure)]
    # Enough kicks but none under pressure: no row.
    rows += [kick(True, qb="K.Calm")] * 12
    # Too few kicks overall: no row.
    rows += [kick(True, qb="K.Rare", **pressure)] * 3
    # No kicker name, or no outcome (counts as an attempt, not a make).
    rows += [kick(True, qb="", **pressure)] * 12 + [kick(True, qb=None)] * 12
    rows += [kick(None, qb="K.Boot", **pressure)]
    got = as_set(kicking.kicker_pressure_splits(plays_df(spark, rows)))
    assert len(got) == 1
    qb, att, made, perc, p_att, p_made, p_perc, diff = got[0]
    assert (qb, att, made, p_att, p_made) == ("K.Boot", 13, 10, 3, 2)
    assert perc == pytest.approx(10 / 13) and p_perc == pytest.approx(2 / 3)
    assert diff == pytest.approx(2 / 3 - 10 / 13)


def test_passer_interception_rates(spark):
    rows = [play(playtype="PASS", qb="Q.Arm")] * 8 + [play(playtype="INTERCEPTION", qb="Q.Arm")] * 2
    rows += [play(playtype="SACK", qb="Q.Arm")] * 5 + [play(playtype="PASS", qb="Q.Few")] * 3
    rows += [play(playtype="PASS", qb="")] * 20 + [play(playtype="INTERCEPTION", qb=None)] * 20
    got = as_set(passing.passer_interception_rates(plays_df(spark, rows), min_attempts=10))
    assert got == [("Q.Arm", 10, 2, 0.2)]


def test_home_field_advantage(spark):
    rows = [play(game="20050911_TA@TB", winner="TB", hometeamscore=24, awayteamscore=17)] * 3
    rows += [play(game="20050918_TC@TD", hometeam="TD", awayteam="TC", winner="TC",
                  hometeamscore=10, awayteamscore=13)]
    # A blank winner (defense code missing) is not a home win.
    rows += [play(game="20050925_TE@TF", hometeam="TF", awayteam="TE", winner="",
                  hometeamscore=3, awayteamscore=20)]
    rows += [play(game="20060910_TA@TB", year=2006, winner="TB", hometeamscore=7, awayteamscore=0)]
    got = as_set(scoring.home_field_advantage(plays_df(spark, rows)))
    assert got == sorted([
        (2005, 3, 1, pytest.approx(1 / 3), pytest.approx((7 - 3 - 17) / 3)),
        (2006, 1, 1, 1.0, 7.0),
    ], key=repr)


def test_penalty_rates(spark):
    rows = [play(offense="TA", penalty=True)] + [play(offense="TA")] * 3
    rows += [play(offense="TB", penalty=None), play(offense="TB", year=2006, penalty=True)]
    rows += [play(offense="", penalty=True), play(offense=None, penalty=True)]
    got = scoring.penalty_rates(plays_df(spark, rows)).collect()
    assert [tuple(r) for r in got] == [
        ("TA", 2005, 4, 1, 0.25), ("TB", 2005, 1, 0, 0.0), ("TB", 2006, 1, 1, 1.0)]


def test_kicker_distance_profile(spark):
    rows = [kick(True, qb="K.Boot", kickdistance="20")] * 4
    rows += [kick(False, qb="K.Boot", kickdistance="21"), kick(True, qb="K.Boot", kickdistance="61")]
    rows += [kick(None, qb="K.Boot", kickdistance="45")]
    # Unreadable distances and kicks without a name are left out.
    rows += [kick(True, qb="K.Boot", kickdistance="")] * 5 + [kick(True, qb="", kickdistance="30")] * 9
    # Too few readable kicks in all: no rows.
    rows += [kick(True, qb="K.Rare", kickdistance="30")] * 6
    got = kicking.kicker_distance_profile(plays_df(spark, rows), min_attempts=7).collect()
    assert [tuple(r) for r in got] == [
        ("K.Boot", "kick20", 4, 4, 1.0), ("K.Boot", "kick30", 1, 0, 0.0),
        ("K.Boot", "kick45", 1, 0, 0.0), ("K.Boot", "kickp", 1, 1, 1.0)]


def test_two_minute_passing(spark):
    late_half = dict(quarter=2, gameminutes=31)
    late_game = dict(quarter=4, gameminutes=0)
    rows = [play(playtype="PASS", qb="Q.Arm", incomplete=False, **late_half)] * 3
    rows += [play(playtype="PASS", qb="Q.Arm", incomplete=True, **late_game)]
    rows += [play(playtype="INTERCEPTION", qb="Q.Arm", **late_game)]
    # Outside the windows: 32 minutes left in the second quarter, 2 in the fourth.
    rows += [play(playtype="PASS", qb="Q.Arm", quarter=2, gameminutes=32)] * 4
    rows += [play(playtype="PASS", qb="Q.Arm", quarter=4, gameminutes=2)] * 4
    # No passer name, no clock, or too few attempts: no row.
    rows += [play(playtype="PASS", qb="", **late_game)] * 9
    rows += [play(playtype="PASS", qb="Q.Arm", quarter=4, gameminutes=None)] * 2
    rows += [play(playtype="PASS", qb="Q.Few", **late_game)] * 2
    got = [tuple(r) for r in passing.two_minute_passing(plays_df(spark, rows), min_attempts=3).collect()]
    assert got == [("Q.Arm", 5, 3, 1, 0.6)]


def test_defender_interceptions(spark):
    rows = [play(playtype="INTERCEPTION", defensiveplayer1="D.Hawk")] * 2
    rows += [play(playtype="INTERCEPTION", defensiveplayer1="D.Ball", year=2006)]
    rows += [play(playtype="INTERCEPTION", defensiveplayer1="A.Cover")] * 2
    # Not an interception, or no defender named: not counted.
    rows += [play(playtype="SACK", defensiveplayer1="D.Hawk")]
    rows += [play(playtype="INTERCEPTION", defensiveplayer1="")] * 3
    rows += [play(playtype="INTERCEPTION", defensiveplayer1=None)] * 3
    got = [tuple(r) for r in passing.defender_interceptions(plays_df(spark, rows)).collect()]
    assert got == [("A.Cover", 2005, 2), ("D.Hawk", 2005, 2), ("D.Ball", 2006, 1)]


def test_late_and_clutch_kicks_at_their_boundaries(spark):
    late = dict(quarter=4, gameminutes=1, gameseconds=59, kickdistance="45")
    rows = [
        kick(True, **late, offensescore=0, defensescore=3),
        kick(False, **late | dict(gameminutes=0, gameseconds=None), offensescore=0, defensescore=1),
        kick(True, **late | dict(gameminutes=0, gameseconds=5, kickdistance="46"), offensescore=2, defensescore=3),
        kick(True, **late | dict(gameminutes=2, kickdistance="x"), offensescore=0, defensescore=3),
        kick(True, **late | dict(gameminutes=5), offensescore=0, defensescore=3),
        kick(True, **late | dict(quarter=5), offensescore=0, defensescore=3),
        kick(True, **late, offensescore=0, defensescore=4),  # too far behind
        kick(True, **late, offensescore=3, defensescore=3),  # level
        kick(True, **late, offensescore=None, defensescore=3),
    ]
    fgs = plays_df(spark, rows)
    assert as_set(kicking.late_kick_outcomes(fgs)) == [(1, False), (5, True)]
    assert as_set(kicking.clutch_fg_by_minute(fgs)) == [(0, 1, False), (0, 1, True), (1, 1, True), (2, 1, True)]
    assert as_set(kicking.pressure_fg_by_second(fgs)) == [(5, 1, True), (None, 1, False)]
    assert as_set(kicking.clutch_fg_distance_bands(fgs)) == [("kick45", 1, False), ("kick45", 3, True), ("kick50", 1, True)]


def test_salaries_are_read_as_written_and_pooled(spark):
    # Made-up salary lines.
    lines = ["name,pos,team,salary,year", "A.Arm,QB,TA,100.5,2005,more", " B.Back ,RB,,N/A,2005", "C.Catch,WR,TA,7,x", "D.End", "", "E.Kick,qb,TA,$1,2005"]
    raw = spark.createDataFrame([("s.csv", k, v) for k, v in enumerate(lines)], "file_name string, line_no long, value string")
    salaries = read_salaries(raw)
    assert as_set(salaries) == sorted([
        ("name", "pos", "team", None, None), ("A.Arm", "QB", "TA", 100.5, 2005), (" B.Back ", "RB", "", None, 2005),
        ("C.Catch", "WR", "TA", 7.0, None), ("D.End", None, None, None, None), ("", None, None, None, None), ("E.Kick", "qb", "TA", None, 2005)], key=repr)
    assert as_set(payroll.skill_position_payroll(salaries)) == [(107.5, 3, 107.5 / 3)]


def test_the_deciding_kick_is_the_last_lead_taken(spark):
    goal = dict(quarter=4, kickdistance="30")
    rows = [
        kick(True, **goal, gameminutes=9, offensescore=0, defensescore=0),  # the lead is lost again
        kick(True, **goal, gameminutes=8, offense="TB", defense="TA", offensescore=1, defensescore=3),
        play(quarter=4, gameminutes=7, offensescore=3, defensescore=4),
        kick(True, **goal, gameminutes=6, offense="TB", defense="TA", offensescore=4, defensescore=3),  # ahead before
        kick(True, **goal, game="second", gameminutes=1, offensescore=0, defensescore=3),  # only ties
        kick(True, **goal, game="third", gameminutes=1, offensescore=0, defensescore=0),
        kick(True, **goal, game="third", gameminutes=0, offense="TB", defense="TA", offensescore=2, defensescore=3),
    ]
    found = kicking.winning_kicks(plays_df(spark, rows)).select("game", "team", "seconds_left", "margin")
    assert as_set(found) == [("20050911_TA@TB", "TB", 480, -2), ("third", "TB", 0, -1)]

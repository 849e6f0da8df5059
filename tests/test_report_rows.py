"""Rows of season, delivery and quality reports, stated by hand on made-up plays and lines."""

import datetime as dt

from gridiron.operators.games import field_goals
from gridiron.operators.parse import parse_lines
from gridiron.reports import kicking, passing, scoring
from gridiron.schemas import SALARIES_SCHEMA
from gridiron.sources.salaries import salary_parse_issues

from helpers import T0
from test_reports import as_set, kick, play, plays_df

LATER = T0 + dt.timedelta(days=1, seconds=5, microseconds=900_000)


def rows(*expected):
    return sorted(expected, key=repr)


def test_play_types_share_their_season(spark):
    plays = [play()] * 3 + [play(playtype="PASS"), play(year=None), play(year=2006, playtype=None)]
    assert as_set(passing.playtype_mix_by_season(plays_df(spark, plays))) == rows(
        (2005, "RUN", 3, 0.75), (2005, "PASS", 1, 0.25), (None, "RUN", 1, 1.0), (2006, None, 1, 1.0))


def test_names_with_two_offenses_in_a_season_are_namesakes(spark):
    def thrown(qb, offense, **changes):
        return play(**{"playtype": "PASS", "qb": qb, "offense": offense, **changes})

    plays = [
        thrown("A.Two", "TA"), thrown("A.Two", "TA"), thrown("A.Two", "TB", playtype="INTERCEPTION"),
        thrown("B.Moved", "TA"), thrown("B.Moved", "TB", year=2006),
        thrown("C.Runner", "TA"), thrown("C.Runner", "TB", playtype="RUN"),
        thrown("D.Blank", "TA"), thrown("D.Blank", ""), thrown("D.Blank", None),
        thrown("", "TA"), thrown("", "TB"), thrown(None, "TA"), thrown(None, "TB"),
    ]
    assert as_set(passing.namesake_passers(plays_df(spark, plays))) == [("A.Two", 2005, 2, 3)]


def test_a_kickers_season_counts_only_made_kicks_as_longest(spark):
    plays = [kick(True, kickdistance="31"), kick(True, kickdistance=""), kick(False, kickdistance="58"),
             kick(False, year=2006, kickdistance="40"), kick(None, year=2007, kickdistance="40")]
    assert as_set(kicking.kicker_season_stats(field_goals(plays_df(spark, plays)))) == rows(
        ("K.Boot", 2005, 3, 2, 2 / 3, 31), ("K.Boot", 2006, 1, 0, 0.0, None), ("K.Boot", 2007, 1, 0, 0.0, None))


def test_pressure_kickers_get_every_salary_row_of_their_name(spark):
    late = dict(quarter=4, gameminutes=0, gameseconds=30, offensescore=7, defensescore=9)
    plays = [kick(True, qb="A.Best", **late)] * 4 + [kick(True, qb="B.Unpaid", **late)] * 4
    plays += [kick(False, qb="C.Miss", **late)] * 4
    paid = [("A.Best", "K", "TA", 10.0, 2005), ("A.Best", "QB", "TB", None, None), ("a.best", "K", "TA", 1.0, 2005),
            ("C.Miss", "K", "TA", 5.0, 2005), (None, "K", "TA", 5.0, 2005)]
    found = kicking.pressure_kicker_salaries(
        field_goals(plays_df(spark, plays)), spark.createDataFrame(paid, SALARIES_SCHEMA))
    assert as_set(found.select("qb", "att", "made", "team", "pos", "salary", "year")) == rows(
        ("A.Best", 4, 4, "TA", "K", 10.0, 2005), ("A.Best", 4, 4, "TB", "QB", None, None))


def _two_games():
    second = dict(game="20060910_TB@TA", dateplayed="20060910", hometeam="TA", awayteam="TB", winner="TA",
                  hometeamscore=3, awayteamscore=0, year=2006)
    return [
        play(touchdown=True), play(playtype="EXTRAPOINT", isgoalgood=True), kick(True), kick(False),
        play(playtype="PUNT", touchdown=True),  # not scored by an offense
        kick(True, **second), play(**{**second, "quarter": 5}), play(**{**second, "playtype": None}),
    ]


def test_points_and_scores_of_each_season_and_game(spark):
    plays = plays_df(spark, _two_games())
    assert as_set(scoring.points_by_season(plays)) == rows((2005, 17, 6, 4), (2006, 3, 0, 3))
    assert as_set(scoring.score_reconciliation(plays)) == rows(
        ("20050911_TA@TB", 17, 10, 7), ("20060910_TB@TA", 3, 3, 0))


def test_games_and_standings(spark):
    plays = plays_df(spark, _two_games())
    assert as_set(scoring.game_summaries(plays)) == rows(
        ("20050911_TA@TB", "20050911", "TB", "TA", "TB", 10, 7, 5, False, 2005),
        ("20060910_TB@TA", "20060910", "TA", "TB", "TA", 3, 0, 3, True, 2006))
    assert as_set(scoring.team_season_records(plays)) == rows(
        ("TA", 2005, 1, 0, 1, 7, 10), ("TB", 2005, 1, 1, 0, 10, 7),
        ("TA", 2006, 1, 1, 0, 3, 0), ("TB", 2006, 1, 0, 1, 0, 3))


def test_salary_lines_name_what_does_not_read(spark):
    # Made-up salary lines.
    lines = ["A.Arm,QB,TA,100.5,2005", "A.Arm,QB,TA,100.5,2005,more", "B.Back,RB,TA,N/A,x", "C.Catch,wr,TA,7,2005", ""]
    raw = spark.createDataFrame([("s.csv", k, v) for k, v in enumerate(lines)], "file_name string, line_no long, value string")
    found = {r["line_no"]: r["issues"] for r in salary_parse_issues(raw).collect()}
    assert found == {1: ["fields"], 2: ["salary", "year"], 3: ["pos"], 4: ["fields", "salary", "year", "pos"]}

"""Drives, next scores, box scores, ratings and result histories on made-up games."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridiron.operators.games import distinct_plays
from gridiron.operators.mend import repair_shifted_lines
from gridiron.operators.parse import parse_lines
from gridiron.plans import jobs
from gridiron.plans.build import ingest
from gridiron.plans.workspace import workspace
from gridiron.reports import box, drives, history, payroll, ratings, winning

from helpers import T0, line_a, line_b, raw_files, raw_lines, rows_as_set

END = line_a("END GAME", quarter="4", minutes="0", down="", own="7", other="3")


def plays_of(spark, values):
    return distinct_plays(ingest(raw_lines(spark, values), persist=False).plays)


def test_copies_are_counted_once_and_corrections_stay(spark):
    run = "(5:00) L.Legs up the middle for 3 yards."
    again = {f"2005_{k}.csv": [line_a(run), line_a(run, seconds="1"), END] for k in "abc"}
    plays = ingest(raw_files(spark, again), persist=False).plays
    once = distinct_plays(plays)
    assert rows_as_set(once, ["playid", "gameseconds", "copies"]) == [
        ("2005_00000000", 0, 3), ("2005_00000001", 1, 3), ("2005_00000002", 0, 3)]
    assert once.drop("copies").exceptAll(plays).isEmpty()


def test_a_drive_ends_with_the_ball_the_half_or_a_kickoff(spark):
    run, kick = "(5:00) L.Legs up the middle for 3 yards.", "K.Boot kicks 65 yards from TA 35 to end zone."
    values = [
        line_a(run, minutes="59", yardline="20"),
        line_a("(4:30) P.Foot punts 40 yards to TB 20.", minutes="58", seconds="30"),
        line_a(run, minutes="57", offense="TB", defense="TA", yardline="33"),
        line_a("(3:00) L.Legs up the middle for 3 yards TOUCHDOWN.", minutes="56", offense="TB", defense="TA"),
        line_a(kick, minutes="55", offense="TB", defense="TA", down=""),
        line_a(run, minutes="54", offense="TB", defense="TA"),  # kept the ball after a kickoff
        line_a(run, quarter="2", minutes="31", offense="TB", defense="TA"),
        line_a(run, quarter="3", minutes="30", offense="TB", defense="TA"),  # the half changed
        line_a("(2:00) A.Kicker 30 yard field goal is No Good.", quarter="3", minutes="29", offense="TB", defense="TA"),
        line_a("Timeout by TA.", quarter="3", minutes="28", down=""),  # no down: not in a drive
        line_a(run, quarter="3", minutes="", offense="TA"),  # no clock
        line_a(run, quarter="5", minutes="9", offense="TB", defense="TA"),
        END,
    ]
    found = drives.drive_log(plays_of(spark, values))
    assert rows_as_set(found) == [
        ("20050911_TA@TB", 1, "TA", 1, 20, 2, 30, "PUNT"),
        ("20050911_TA@TB", 2, "TB", 1, 33, 2, 60, "TOUCHDOWN"),
        ("20050911_TA@TB", 3, "TB", 1, 50, 2, 23 * 60, "OTHER"),
        ("20050911_TA@TB", 4, "TB", 3, 50, 2, 60, "MISSED"),
        ("20050911_TA@TB", 5, "TB", 5, 50, 1, 0, "OTHER"),
    ]


def test_next_scores_look_ahead_within_the_half(spark):
    run = "(5:00) L.Legs up the middle for 3 yards."
    values = [
        line_a(run, minutes="59", yardline="1"),
        line_a(run, minutes="58", yardline="2", offense="TB", defense="TA"),
        line_a("(2:00) A.Kicker 30 yard field goal is GOOD.", minutes="57", yardline="3"),
        line_a(run, minutes="56", yardline="4"),  # nobody scores again in this half
        line_a("(2:00) L.Legs for 3 yards TOUCHDOWN.", quarter="3", minutes="29", yardline="1"),
        END,
    ]
    found = drives.expected_points(plays_of(spark, values))
    assert rows_as_set(found) == [(1, 1, 2, 5.0), (1, 2, 1, -3.0), (1, 3, 1, 3.0), (1, 4, 1, 0.0)]


def test_plays_without_a_down_or_yard_line_add_no_points(spark):
    plays = spark.createDataFrame([
        ("a", "g", 50, "TA", 1, 50, False),
        ("b", "g", 49, "TA", None, 40, False),
        ("c", "g", 48, "TA", 1, None, False),
        ("d", "g", 47, "TB", 2, 30, True),
        ("e", None, 50, "TA", 1, 50, False),
    ], "playid string, game string, gameminutes int, offense string, down int, yardline int, touchdown boolean")
    plays = plays.selectExpr("*", "1 AS quarter", "0 AS gameseconds", "2005 AS year", "'RUN' AS playtype", "false AS isgoalgood")
    assert rows_as_set(drives.points_added(plays), ["playid", "before", "after", "added"]) == [
        ("a", -3.5, -7.0, -3.5), ("d", 7.0, 7.0, 0.0), ("e", -3.5, 0.0, 3.5)]


def test_box_scores_read_gains_and_conversions(spark):
    third = {"down": "3", "togo": "4"}
    values = [
        line_a("(5:00) L.Legs up the middle for 3 yards.", **third),
        line_a("(5:00) L.Legs up the middle for 4 yards for 9 yards.", **third, seconds="1"),
        line_a("(5:00) L.Legs to TB 3 for -2 yards TOUCHDOWN.", **third, seconds="2"),
        line_a("Timeout by TA at 4:00.", **third, seconds="3"),  # a run without a gain is no try
        line_a("(5:00) T.Arm pass short to R.Hands for 11 yards.", **third, seconds="4"),
        line_a("(5:00) T.Arm pass incomplete to R.Hands for 11 yards.", **third, seconds="5"),
        line_a("(5:00) T.Arm sacked at TA 3 for -7 yards.", **third, seconds="6"),
        line_a("(5:00) T.Arm scrambles right for no gain.", seconds="7"),
        line_a("(5:00) T.Arm. pass intended for R.Hands INTERCEPTED by D.Back at TB 9 for 30 yards.", **third, seconds="8"),
        line_a("(5:00) L.Legs for 50 yards No Play.", **third, seconds="9"),
        END,
    ]
    found = box.box_scores(plays_of(spark, values))
    assert rows_as_set(found) == [
        ("20050911_TA@TB", "TA", 7, 5, 11, -7, 9, 1, 7, 3),
        ("20050911_TA@TB", "TB", 3, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_seasons_are_replayed_in_order_from_level_ratings(spark, sf001):
    plays = jobs.attach_results(spark, sf001)
    games = {}
    for r in plays.select("game", "dateplayed", "hometeam", "awayteam", "winner", "year").distinct().collect():
        if r["hometeam"] != r["awayteam"] and r["winner"] in (r["hometeam"], r["awayteam"]):
            known = games.setdefault(r["game"], [None, r["dateplayed"], r["game"], r["hometeam"], r["awayteam"], r["winner"]])
            known[0] = max((y for y in (known[0], r["year"]) if y is not None), default=None)
    expected, played = {}, {}
    for season, _, _, home, away, winner in sorted(games.values(), key=lambda g: g[1:3]):
        a, b = (expected.get((season, t), 1500.0) for t in (home, away))
        change = 20 * ((winner == home) - 1 / (1 + 10 ** ((b - a) / 400)))
        expected[season, home], expected[season, away] = a + change, b - change
        for team in (home, away):
            played[season, team] = played.get((season, team), 0) + 1
    found = {(r["season"], r["team"]): r for r in ratings.team_season_elo(plays).collect()}
    assert {k: r["games"] for k, r in found.items()} == played
    assert {k: r["rating"] for k, r in found.items()} == pytest.approx(expected)
    assert sum(expected.values()) / len(expected) == pytest.approx(1500)


def test_results_stand_until_a_delivery_changes_them(spark):
    def end(own, minutes):
        return [line_a("END GAME", quarter="4", minutes=minutes, own=own, other="3")]

    days = [T0 + dt.timedelta(days=k) for k in range(5)]
    files = {
        "2005_a.csv": [line_a("(5:00) L.Legs up the middle for 3 yards.")],  # no result yet
        "2005_b.csv": end("7", "5"),
        "2005_c.csv": end("9", "6"),  # late, but earlier in the game
        "2005_d.csv": end("0", "1"),
        "2005_e.csv": end("7", "0"),  # back to the first result
    }
    kept = ingest(raw_files(spark, files, dict(zip(files, days))), persist=False).kept
    found = history.result_history(kept).orderBy("valid_from").collect()
    assert [tuple(r)[1:] for r in found] == [
        (days[1], days[3], "TA", 3, 7), (days[3], days[4], "TB", 3, 0), (days[4], None, "TA", 3, 7)]


def test_latest_results_are_those_of_all_lines(spark, sf001):
    latest = jobs.result_history(spark, sf001).where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert rows_as_set(latest) == rows_as_set(jobs.game_results(spark, sf001))


def test_lines_with_separators_in_the_text_are_mended(spark):
    text = "(5:00) L.Legs left, then right,\tfor 3 yards."
    good = line_a("(5:00) L.Legs up the middle for 3 yards.")
    values = [good, line_a(text) + "\r", line_b(text), line_a(text, own="x"), line_a(text)[:-6], line_b(text).replace("TA,TB", "T\tA,TB"), END]
    raw = raw_lines(spark, values)
    mended = repair_shifted_lines(parse_lines(raw))
    flat = "(5:00) L.Legs left  then right  for 3 yards."
    assert rows_as_set(mended, ["line_no", "value"]) == [(2, line_a(flat) + "\r"), (3, line_b(flat))]
    whole = ingest(raw.join(mended, "line_no", "left_anti").select(*raw.columns).union(mended.select(*raw.columns)), persist=False)
    assert whole.plays.count() == ingest(raw, persist=False).plays.count() + 2


def test_kickers_are_paid_by_their_own_team_and_season(spark):
    goal = "(0:10) A.Kicker 30 yard field goal is GOOD."
    values = [line_a(goal), line_a(goal, seconds="1"), line_a("A.Kicker extra point is GOOD.", seconds="2"),
              line_a(goal.replace("GOOD", "No Good"), seconds="3"), line_a(goal, year=""), line_a(goal, year="2006"), END]
    paid = [("A.Kicker", " k ", "TA", 7.0, 2005)] * 2 + [("A.Kicker", "K", "TA", 7.0, 2005), ("A.Kicker", "QB", "TA", 50.0, 2005),
            ("A.Kicker", "K", "TB", 90.0, 2006), ("A.Kicker", "K", "TA", 1.0, None)]
    salaries = spark.createDataFrame(paid, "name string, pos string, team string, salary float, year int")
    assert rows_as_set(payroll.kicker_value(plays_of(spark, values), salaries)) == [
        ("A.Kicker", "TA", 2005, 3, 2, 7, 14.0, 2.0), ("A.Kicker", "TA", 2006, 1, 1, 3, None, None), ("A.Kicker", "TA", None, 1, 1, 3, None, None)]


def test_win_chances_follow_the_lead_and_hold_in_later_seasons(spark, sf001):
    plays = jobs.distinct_plays(spark, sf001)
    chances = winning.win_probability(plays)
    later = plays.where("year >= 2010").join(chances, "playid")
    own = F.when(F.col("winner") == F.col("offense"), F.col("p_win")).otherwise(1 - F.col("p_win"))
    assert later.agg(F.avg(-F.log(own))).first()[0] <= 0.65
    assert chances.where("p_win IS NULL OR p_win NOT BETWEEN 0 AND 1").isEmpty()
    usable = "quarter IS NOT NULL AND gameminutes IS NOT NULL AND gameseconds IS NOT NULL AND offensescore IS NOT NULL AND defensescore IS NOT NULL AND down IS NOT NULL"
    assert chances.count() == plays.where(usable).count()
    nothing_known = winning.win_probability(plays.where("year >= 2010"))
    assert nothing_known.select("p_win").distinct().collect() == [(0.5,)]


def test_reports_on_kicks_compare_only_kicks(spark, tmp_path):
    # Made-up lines: a kick that was sent twice, in a second file, and a run.
    kick = line_a("(1:00) 4-K.Kicker 30 yard field goal is GOOD.", quarter="4", minutes="1", own="7", other="9")
    run = line_a("(9:00) A.Runner to TB 30 for 3 yards.", quarter="4")
    raw_files(spark, {"2005_a.csv": [kick, run], "2005_b.csv": [kick, run]}).write.parquet(f"{tmp_path}/play_lines.parquet")
    assert jobs.pressure_effect(spark, str(tmp_path)).count() == 0  # no kicks outside a situation
    assert [(r["kicks"], r["made"]) for r in jobs.kicker_skill(spark, str(tmp_path)).collect()] == [(1, 1)]
    shared = workspace(spark, str(tmp_path))
    assert [(r["playtype"], r["copies"]) for r in shared.distinct_kicks.collect()] == [("FIELDGOAL", 2)]
    assert "distinct_plays" not in vars(shared)


def test_the_last_play_shows_a_blank_offense_as_repaired(spark, tmp_path):
    raw_lines(spark, [line_a("END GAME", quarter="4", minutes="0", offense=" ")]).write.parquet(f"{tmp_path}/play_lines.parquet")
    assert [r["offense"] for r in jobs.last_play_per_game(spark, str(tmp_path)).collect()] == ["TA"]

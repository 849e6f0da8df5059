"""Named jobs over a data folder.

Each function takes a Spark session and the folder holding the raw tables
(``play_lines``, ``salary_lines``, ``watch_names`` as Parquet) and returns the
result as a DataFrame.  Jobs over plays share the folder's ``Workspace``, so
the raw lines are parsed once per application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import games, mend
from ..reports import box, drives, history, kick_chances, kicking, passing, payroll, quality, ratings, scoring, winning
from ..schemas import LINE_COLUMNS, PLAYS_COLUMNS
from ..sources import raw as raw_source
from ..sources import salaries as salary_source
from ..sources.plays_io import read_plays as read_plays_files
from ..sources.plays_io import write_plays as write_plays_files
from . import etl, incremental, published
from .workspace import work_dir, workspace

KEY = ["file_name", "line_no"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspace(spark, data_dir).lines


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).filter(F.col("kept"))


def _with_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).filter(F.col("layout").isNotNull())


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspace(spark, data_dir).plays


def _fgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return workspace(spark, data_dir).fgs


# Sources and sinks


def read_raw_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw play-log line: ``value, file_name, seq``."""
    return raw_source.read_raw_plays(workspace(spark, data_dir).raw_lines)


def read_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed salaries: ``name, pos, team, salary, year``."""
    return workspace(spark, data_dir).salaries


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh into a new folder under the checkpoint location; returns
    the published plays table."""
    ws = workspace(spark, data_dir)
    out = etl.run_etl(spark, ws.raw_lines, ws.salary_lines, work_dir(spark, "run_etl"))
    return etl.published_plays(spark, out)


def write_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays written as Parquet partitioned by season, then read back."""
    path = work_dir(spark, "write_plays")
    write_plays_files(_plays(spark, data_dir), path, "parquet")
    return read_plays_files(spark, path, "parquet")


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays written as tab-separated text, then scanned with the fixed schema."""
    path = work_dir(spark, "read_plays")
    write_plays_files(_plays(spark, data_dir), path, "tsv")
    return read_plays_files(spark, path, "tsv")


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table, written and read back:
    ``file_name, line_no, value, reason``."""
    path = work_dir(spark, "export_rejects")
    workspace(spark, data_dir).ingest.rejects().write.parquet(path)
    return spark.read.parquet(path)


# Per-line steps


def normalize_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line split on commas and mapped from layout A or B to the
    typed line columns, with its layout and field count."""
    columns = [F.col("offense_raw").alias("offense") if c == "offense" else F.col(c)
               for c in LINE_COLUMNS]
    return _lines(spark, data_dir).select(*KEY, "layout", "width", *columns)


def classify_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play type of every line with a layout: the number and name of the
    first of the fourteen description rules it matches."""
    return _with_layout(spark, data_dir).select(*KEY, "rule", "playtype")


def parse_game_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date, away team and home team read from each line's game id, and
    whether an id was found."""
    return _with_layout(spark, data_dir).select(
        *KEY, "found", "dateplayed", "awayteam", "hometeam"
    )


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw line is kept and, if not, the first check it fails."""
    return _lines(spark, data_dir).select(*KEY, "kept", "reason")


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw lines per reason."""
    return workspace(spark, data_dir).ingest.reject_counts()


def extract_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passer or kicker, ball carrier or receiver and defenders of each
    kept line, by the rule that classified it."""
    return _kept(spark, data_dir).select(
        *KEY, "qb", "offensiveplayer", "defensiveplayer1", "defensiveplayer2"
    )


def flag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty, fumble, touchdown and incomplete-pass flags of each kept line."""
    return _kept(spark, data_dir).select(*KEY, "penalty", "fumble", "touchdown", "incomplete")


def kick_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each kept kick was good, and the field-goal distance as written."""
    return _kept(spark, data_dir).select(*KEY, "isgoalgood", "kickdistance")


def repair_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense and defense of each kept line after blank codes are filled from
    the game id."""
    return _kept(spark, data_dir).select(*KEY, "offense", "defense")


def assign_play_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play id of each kept line: its file prefix and running number within
    the prefix."""
    return workspace(spark, data_dir).ingest.kept.select(*KEY, "playid")


# Games


def last_play_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's last play in true game time, with the repaired offense."""
    return games.last_play_per_game(workspace(spark, data_dir).ingest.kept)


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred winner and final score of every game with a late-game play."""
    return workspace(spark, data_dir).ingest.results


def attach_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-column plays table: every play of a finished game, with the
    game's result."""
    return _plays(spark, data_dir).select(*PLAYS_COLUMNS)


def field_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plays classified as field goals, all 31 columns."""
    return _fgs(spark, data_dir).select(*PLAYS_COLUMNS)


# Play selection and passing


def third_down_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each play type on third down at each distance, against plays of
    every down at that distance."""
    return passing.third_down_mix(_plays(spark, data_dir))


def passer_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completions, incompletions and rate per passer: overall, and in the
    fourth quarter when level or ahead and when behind."""
    return passing.passer_splits(_plays(spark, data_dir))


def playtype_mix_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per type and season, with their share of the season."""
    return passing.playtype_mix_by_season(_plays(spark, data_dir))


def namesake_passers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passer names credited to two or more offenses in one season."""
    return passing.namesake_passers(_plays(spark, data_dir))


def approx_distinct_passers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct passers per season."""
    return passing.approx_distinct_passers(_plays(spark, data_dir))


def approx_top_ball_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten players with the most run plays."""
    return passing.approx_top_ball_carriers(_plays(spark, data_dir))


# Kicking


def kicker_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career field-goal figures of busy kickers, repeated for each season and
    quarter the name appears in."""
    return kicking.kicker_careers(_plays(spark, data_dir))


def late_game_kicker_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career field-goal figures of busy kickers, repeated for each fourth-
    quarter minute of at most 1 in which the name appears."""
    return kicking.late_game_kicker_careers(_plays(spark, data_dir))


def late_kick_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field goals in the fourth quarter with at most 1 full minute left (under
    two minutes), by outcome."""
    return kicking.late_kick_outcomes(_fgs(spark, data_dir))


def fg_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-goal attempts, makes and rate per quarter."""
    return kicking.fg_by_quarter(_fgs(spark, data_dir))


def fg_by_quarter_losing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-goal attempts, makes and rate per quarter, for kicks by a trailing
    team."""
    return kicking.fg_by_quarter_losing(_fgs(spark, data_dir))


def fg_by_quarter_winning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-goal attempts, makes and rate per quarter, for kicks by a leading
    team."""
    return kicking.fg_by_quarter_winning(_fgs(spark, data_dir))


def fg_by_quarter_tied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-goal attempts, makes and rate per quarter, for kicks with the
    score level."""
    return kicking.fg_by_quarter_tied(_fgs(spark, data_dir))


def fg_by_quarter_clutch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-goal attempts, makes and rate per quarter, for kicks trailing by 1
    to 3 points."""
    return kicking.fg_by_quarter_clutch(_fgs(spark, data_dir))


def fg_situation_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-goal figures per quarter for every game situation at once, from
    one aggregate."""
    return kicking.fg_situation_board(_fgs(spark, data_dir))


def clutch_fg_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clutch field goals of 35 yards or more, per quarter and distance."""
    return kicking.clutch_fg_by_distance(_fgs(spark, data_dir))


def fg_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field goals per distance band and outcome."""
    return kicking.fg_distance_bands(_fgs(spark, data_dir))


def clutch_fg_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clutch field goals per distance band and outcome."""
    return kicking.clutch_fg_distance_bands(_fgs(spark, data_dir))


def clutch_fg_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clutch fourth-quarter field goals per minute left (4 to 0) and outcome."""
    return kicking.clutch_fg_by_minute(_fgs(spark, data_dir))


def pressure_fg_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure field goals (clutch, final minute) per second left and outcome."""
    return kicking.pressure_fg_by_second(_fgs(spark, data_dir))


def best_pressure_kickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kickers with the best make rate under pressure, given enough attempts."""
    return kicking.best_pressure_kickers(_fgs(spark, data_dir))


def best_pressure_kickers_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kickers with the best make rate under pressure in seasons 2002 to 2009."""
    return kicking.best_pressure_kickers_era(_fgs(spark, data_dir))


def kicker_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-goal attempts, makes, rate and longest make per kicker and season."""
    return kicking.kicker_season_stats(_fgs(spark, data_dir))


def pressure_kicker_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rows of the best pressure kickers."""
    ws = workspace(spark, data_dir)
    return kicking.pressure_kicker_salaries(ws.fgs, ws.salaries)


def approx_kick_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of field-goal distance per outcome,
    approximately."""
    return kicking.approx_kick_distance_quantiles(_fgs(spark, data_dir))


def fg_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a field goal is good at each distance from 15 to 70
    yards, never rising with distance."""
    return ratings.fg_success_model(_fgs(spark, data_dir))


# Scoring, games and teams


def points_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """All final-score points against the points from offensive touchdowns and
    from kicks."""
    return scoring.points_by_source(_plays(spark, data_dir))


def points_by_source_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points by source before 2010, with touchdowns split by run, pass and
    scramble."""
    return scoring.points_by_source_era(_plays(spark, data_dir))


def points_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points by source for each season."""
    return scoring.points_by_season(_plays(spark, data_dir))


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's inferred final score against the points its scoring plays
    imply."""
    return scoring.score_reconciliation(_plays(spark, data_dir))


def game_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per finished game: date, teams, winner, final score, plays,
    overtime and season."""
    return scoring.game_summaries(_plays(spark, data_dir))


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, wins, losses and points for and against per team and season."""
    return scoring.team_season_records(_plays(spark, data_dir))


def team_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares team ratings that best explain the final score margins."""
    return ratings.team_margin_ratings(_plays(spark, data_dir))


# Salaries


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rows of the watched players."""
    ws = workspace(spark, data_dir)
    return payroll.salary_history(ws.salaries, ws.watch_names)


def kicker_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total kicker salary, kicker rows and salary per row."""
    return payroll.kicker_payroll(workspace(spark, data_dir).salaries)


def skill_position_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary, rows and salary per row of quarterbacks, running backs,
    receivers and tight ends."""
    return payroll.skill_position_payroll(workspace(spark, data_dir).salaries)


def payroll_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary, salaried rows and average salary per position."""
    return payroll.payroll_by_position(workspace(spark, data_dir).salaries)


def salary_parse_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary lines that do not read cleanly, with their issues."""
    return salary_source.salary_parse_issues(workspace(spark, data_dir).salary_lines)


# Data quality and deliveries


def reject_report_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per file and reason, with their share of the file."""
    return quality.reject_report_by_file(_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept line texts that occur more than once, with how many files hold
    them."""
    return quality.repeated_lines(_lines(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered again unchanged under another name, with their original."""
    return quality.resent_files(workspace(spark, data_dir).raw_lines)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose lines came in more than one delivery, with the delay."""
    return quality.late_arrivals(_lines(spark, data_dir))


def clock_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays whose clock in the description disagrees with the clock fields."""
    return quality.clock_consistency(_plays(spark, data_dir))


def unfinished_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games without a late-game play, which the plays table leaves out."""
    return quality.unfinished_games(_lines(spark, data_dir))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, kept and rejected lines, games and lines in plays per source
    file."""
    ws = workspace(spark, data_dir)
    return quality.file_inventory(ws.lines, ws.ingest.results)


# Incremental refresh

REFRESH_BATCHES = 4


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the play-log files in delivery order, in four batches, into a
    new state folder whose game buckets are sized for the input; returns the
    plays table after the last batch."""
    raw = workspace(spark, data_dir).raw_lines
    state = incremental.RefreshState(
        work_dir(spark, "incremental_refresh"), buckets=incremental.buckets_for(raw.count())
    )
    batches = incremental.arrival_batches(raw, REFRESH_BATCHES)
    return incremental.refresh_in_batches(spark, raw, state, batches)


def fourth_down_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punts, field goals and attempts to convert on fourth down at each
    distance up to 10 yards."""
    return passing.fourth_down_choices(_plays(spark, data_dir))


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games won by the team that trailed when the fourth quarter began."""
    return scoring.comeback_wins(_plays(spark, data_dir))


def kicker_pressure_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kicker's make rate under pressure against their overall rate."""
    return kicking.kicker_pressure_splits(_fgs(spark, data_dir))


def passer_interception_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes thrown, interceptions and interception rate per passer."""
    return passing.passer_interception_rates(_plays(spark, data_dir))


def home_field_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of finished games won by the home team, and the average home
    margin, per season."""
    return scoring.home_field_advantage(_plays(spark, data_dir))


def penalty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays with a penalty per offense and season."""
    return scoring.penalty_rates(_plays(spark, data_dir))


def kicker_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each busy kicker's field-goal attempts, makes and rate per distance
    band."""
    return kicking.kicker_distance_profile(_fgs(spark, data_dir))


def two_minute_passing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, completions, interceptions and completion rate per passer in
    the last two minutes of each half."""
    return passing.two_minute_passing(_plays(spark, data_dir))


def defender_interceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interceptions per defender and season."""
    return passing.defender_interceptions(_plays(spark, data_dir))


# Reports on plays without copies


def distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play once, with the number of copies that were delivered."""
    return workspace(spark, data_dir).distinct_plays


def drive_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drives of every game, with how each one ended."""
    return drives.drive_log(workspace(spark, data_dir).distinct_plays)


def expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each down at each yard line is worth in points of the next score."""
    return drives.expected_points(workspace(spark, data_dir).distinct_plays)


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, yards, interceptions and third downs of both teams of every game."""
    return box.box_scores(workspace(spark, data_dir).distinct_plays)


def kicker_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kicker's points for a team in a season against that team's pay."""
    ws = workspace(spark, data_dir)
    return payroll.kicker_value(ws.distinct_kicks, ws.salaries)


def win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the offense of each play is to win the game."""
    return winning.win_probability(workspace(spark, data_dir).distinct_plays)


def team_season_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's Elo rating at the end of each season."""
    return ratings.team_season_elo(_plays(spark, data_dir))


def result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result that deliveries gave a game, with the time span in which it stood."""
    return history.result_history(workspace(spark, data_dir).ingest.kept)


def repair_shifted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines mended so that they can be ingested, written as raw lines and read
    back."""
    path = work_dir(spark, "repaired_lines")
    mend.repair_shifted_lines(_lines(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select(*KEY, F.col("value").alias("repaired"))


def published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the plays and salaries tables, then stores every report over them; returns
    the reports' control totals."""
    ws = workspace(spark, data_dir)
    out = etl.run_etl(spark, ws.raw_lines, ws.salary_lines, work_dir(spark, "published"), register=False, parsed=ws.ingest)
    tables = published.Published(etl.published_plays(spark, out), spark.read.parquet(out.salaries_path), ws.watch_names)
    return published.publish_reports(tables, work_dir(spark, "reports"))


def points_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much each play changed the points that its team could expect."""
    return drives.points_added(workspace(spark, data_dir).distinct_plays)


def winning_kicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field goal that decided each game, where one did."""
    return kicking.winning_kicks(workspace(spark, data_dir).distinct_plays)


def clean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each salary once, mended, and every other line to a quarantine table beside it;
    returns the salaries."""
    folder = work_dir(spark, "clean_salaries")
    mended = salary_source.mend_salaries(workspace(spark, data_dir).salary_lines)
    mended.where("NOT good").select(*KEY, "value").write.parquet(f"{folder}/quarantine")
    salary_source.clean_salaries(mended).write.parquet(f"{folder}/salaries")
    return spark.read.parquet(f"{folder}/salaries")


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's unbroken runs of seasons at a team, with plays and pay."""
    ws = workspace(spark, data_dir)
    salaries = salary_source.clean_salaries(salary_source.mend_salaries(ws.salary_lines))
    return payroll.player_stints(ws.distinct_plays, salaries)


def kicker_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kicker's field goals against what an average kicker makes from there."""
    return kick_chances.kicker_skill(workspace(spark, data_dir).distinct_kicks)


def pressure_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much kickers miss more under pressure than from like distances otherwise."""
    return kick_chances.pressure_effect(workspace(spark, data_dir).distinct_kicks)


def withdraw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges all play-log files into a new state, then takes the re-sent ones back out;
    returns the plays table afterwards."""
    raw = workspace(spark, data_dir).raw_lines
    state = incremental.RefreshState(
        work_dir(spark, "withdraw_files"), buckets=incremental.buckets_for(raw.count())
    )
    incremental.apply_batch(spark, state, raw)
    incremental.withdraw_files(spark, state, quality.resent_files(raw))
    return incremental.current_plays(spark, state)

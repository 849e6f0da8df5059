"""From raw play-log lines to typed plays, as column expressions.

Each step adds columns to a DataFrame of raw lines (``file_name``,
``line_no``, ``value``, ...).  Nothing leaves the JVM: splitting, pattern
matching and extraction are Spark built-ins, so one scan feeds a single
code-generated projection.

Steps, in the order ``parse_lines`` applies them:

1. ``normalize_layouts``: split on commas, pick layout A or B, type 13 columns.
2. ``classify_plays``: first matching description rule gives ``rule`` and ``playtype``.
3. ``extract_players``: passer or kicker, offensive player and defenders.
4. ``flag_events``: penalty, fumble, touchdown and incomplete flags.
5. ``kick_outcomes``: whether a kick was good, and the field-goal distance.
6. ``parse_game_key``: date, away and home team out of the game id.
7. ``repair_teams``: fill a blank offense from the game id.
8. ``split_rejects``: the first failing check of each line, or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..schemas import LINE_FIELDS

FIELDS = "_fields"

# Zero-based field positions of the 13 aligned columns in each layout.
LAYOUT_A_POSITIONS = list(range(13))
LAYOUT_B_POSITIONS = [0, 1, 2, 3, 4, 5, 6, 7, 8, 11, 15, 16, 17]

# Widths a well-formed line has in each layout.
LAYOUT_WIDTH = {"A": 13, "B": 18}


def _field(i: int) -> Column:
    return F.get(F.col(FIELDS), i)


def normalize_layouts(raw: DataFrame) -> DataFrame:
    """Splits ``value`` on every comma and aligns both layouts.

    Layout A holds the description in field 9, layout B in field 11; the
    layout is A when field 9 has more than 7 characters, else B when field 11
    has, else NULL.  Adds ``layout``, ``width`` (number of fields) and the 13
    columns ``game`` ... ``year``.  Fields 0-8 are the same in both layouts;
    the description, scores and season are NULL without a layout.  Integer
    columns are NULL unless the field is an optionally signed integer.
    """
    df = raw.withColumn(FIELDS, F.split(F.col("value"), ",", -1))
    layout = F.when(F.length(_field(9)) > 7, F.lit("A")).when(
        F.length(_field(11)) > 7, F.lit("B")
    )
    df = df.withColumn("width", F.size(F.col(FIELDS))).withColumn("layout", layout)
    is_a = F.col("layout") == "A"
    is_b = F.col("layout") == "B"
    columns = []
    for (name, kind), pos_a, pos_b in zip(
        LINE_FIELDS, LAYOUT_A_POSITIONS, LAYOUT_B_POSITIONS
    ):
        if pos_a == pos_b:
            text = _field(pos_a)
        else:
            text = F.when(is_a, _field(pos_a)).when(is_b, _field(pos_b))
        value = tx.int_field(text) if kind == "int" else text
        columns.append(value.alias(name))
    return df.select("*", *columns)


def description() -> Column:
    """``playdesc`` as ``normalize_layouts`` gives it, from a line's ``value`` and ``layout``."""
    at = [name for name, _ in LINE_FIELDS].index("playdesc")
    fields = F.split(F.col("value"), ",", -1)
    return F.when(F.col("layout") == "A", F.get(fields, LAYOUT_A_POSITIONS[at])).when(
        F.col("layout") == "B", F.get(fields, LAYOUT_B_POSITIONS[at])
    )


def classify_plays(df: DataFrame) -> DataFrame:
    """Adds ``rule`` (1-14) and ``playtype``: the first rule the description
    matches, or NULL for both when none does (or there is no description)."""
    desc = F.col("playdesc")
    rule = None
    for number, _, needle, pattern in tx.PLAY_RULES:
        test = tx.matches_rule(desc, needle, pattern)
        rule = F.when(test, F.lit(number)) if rule is None else rule.when(test, F.lit(number))
    labels = F.array(*[F.lit(label) for label in tx.PLAY_TYPES])
    return df.withColumn("rule", rule).withColumn(
        "playtype", F.get(labels, F.col("rule") - 1)
    )


def extract_players(df: DataFrame) -> DataFrame:
    """Adds ``qb``, ``offensiveplayer``, ``defensiveplayer1`` and
    ``defensiveplayer2`` from the description, by the rule that classified it.

    Names lose all whitespace; a name a rule does not produce is ''.
    """
    rule = F.col("rule")
    desc = F.col("playdesc")

    def before(word: str, shape: str = tx.NAME) -> Column:
        return tx.extract(desc, f"({shape})\\s*{word}")

    at_start = tx.extract(desc, f"^({tx.NAME})")
    qb = (
        F.when(rule.isin(1, 3), before("pass"))
        .when(rule == 2, tx.extract(desc, f"({tx.DOTTED})"))
        .when(rule == 4, before("punts", tx.INITIAL))
        .when(rule == 6, before("spiked the ball"))
        .when(rule == 7, tx.extract(desc, f"({tx.DOTTED})"))
        .when(rule == 8, at_start)
        .when(rule == 10, before("kneels"))
        .when(rule == 12, before("scrambles"))
    )
    offensive = (
        F.when(rule == 3, tx.extract(desc, f".*to ({tx.INITIAL})"))
        .when(rule == 5, before("kicks", tx.INITIAL))
        .when(rule.isin(9, 14), at_start)
    )
    defensive = F.when(
        rule == 2, tx.extract(desc, f".*INTERCEPTED by ({tx.NAME})")
    ).when(rule == 9, tx.extract(desc, r".*(\.\s?[A-Za-z]*)"))

    def clean(c: Column) -> Column:
        return F.coalesce(tx.strip_whitespace(c), F.lit(""))

    return df.select(
        "*",
        clean(qb).alias("qb"),
        clean(offensive).alias("offensiveplayer"),
        clean(defensive).alias("defensiveplayer1"),
        F.lit("").alias("defensiveplayer2"),
    )


def flag_events(df: DataFrame) -> DataFrame:
    """Adds ``penalty``, ``fumble``, ``touchdown`` (the upper-case event word
    appears anywhere) and ``incomplete`` (rule 1 classified the play)."""
    desc = F.col("playdesc")

    def has(word: str) -> Column:
        return F.coalesce(desc.contains(word), F.lit(False))

    return df.select(
        "*",
        has(tx.PENALTY_WORD).alias("penalty"),
        has(tx.FUMBLE_WORD).alias("fumble"),
        has(tx.TOUCHDOWN_WORD).alias("touchdown"),
        F.coalesce(F.col("rule") == 1, F.lit(False)).alias("incomplete"),
    )


def kick_outcomes(df: DataFrame) -> DataFrame:
    """Adds ``isgoalgood`` and ``kickdistance``.

    A field goal or extra point is good unless its lower-cased text says
    'no good', 'missed' or 'blocked'.  A field goal's distance is the run of
    digits right after the first dotted name; elsewhere it is ''.
    """
    rule = F.col("rule")
    lowered = F.lower(F.col("playdesc"))
    failed = None
    for phrase in tx.KICK_FAILED_PHRASES:
        test = lowered.contains(phrase)
        failed = test if failed is None else failed | test
    good = rule.isin(7, 8) & ~failed
    distance = F.when(
        rule == 7, tx.extract(F.col("playdesc"), f"{tx.DOTTED}\\s*([0-9]*)")
    ).otherwise(F.lit(""))
    return df.select(
        "*",
        F.coalesce(good, F.lit(False)).alias("isgoalgood"),
        distance.alias("kickdistance"),
    )


def parse_game_key(df: DataFrame) -> DataFrame:
    """Adds ``found``, ``dateplayed``, ``awayteam`` and ``hometeam`` from the
    leftmost ``digits_CAPS@CAPS`` inside ``game``; all NULL when absent."""
    game = F.col("game")
    found = F.coalesce(game.rlike(tx.GAME_KEY), F.lit(False))
    df = df.withColumn("found", found)

    def part(i: int) -> Column:
        return F.when(F.col("found"), tx.extract(game, tx.GAME_KEY, i))

    return df.select(
        "*",
        part(1).alias("dateplayed"),
        part(2).alias("awayteam"),
        part(3).alias("hometeam"),
    )


def repair_teams(df: DataFrame) -> DataFrame:
    """Fills a blank offense from the game id, in two steps.

    1. A blank offense becomes the away team when the defense is the home
       team, else the home team.
    2. If the defense is blank, the offense becomes the home team when it is
       the home team, else the away team.  The defense itself stays blank.
    Comparisons trim spaces.
    """
    offense = F.col("offense")
    defense = F.col("defense")
    home = F.col("hometeam")
    away = F.col("awayteam")

    def blank(c: Column) -> Column:
        return F.trim(c) == ""

    step1 = F.when(
        blank(offense), F.when(F.trim(defense) == home, away).otherwise(home)
    ).otherwise(offense)
    step2 = F.when(
        blank(defense), F.when(F.trim(step1) == home, home).otherwise(away)
    ).otherwise(step1)
    return df.withColumn("offense", step2)


def _tab_in_kept_fields() -> Column:
    kept_b = F.concat_ws(",", *[_field(i) for i in LAYOUT_B_POSITIONS])
    return F.when(F.col("layout") == "A", F.col("value").contains("\t")).otherwise(
        kept_b.contains("\t")
    )


def split_rejects(df: DataFrame) -> DataFrame:
    """Adds ``reason``, the first failing check, and ``kept`` (no check failed).

    Checks, in order: ``malformed`` (under 10 fields, or a short field 9 and
    under 12), ``no_description``, ``too_short`` (A with 10 fields, B with 12),
    ``notfound`` (no rule matched), ``gamenotfound`` (no game key) and
    ``bad_width`` (not 13 fields for A or 18 for B, or a tab in a kept field).
    A header line fails as ``gamenotfound``.
    """
    width = F.col("width")
    layout = F.col("layout")
    short9 = F.length(_field(9)) <= 7
    short11 = F.length(_field(11)) <= 7
    reason = (
        F.when((width < 10) | (short9 & (width < 12)), F.lit("malformed"))
        .when(short9 & short11, F.lit("no_description"))
        .when(
            ((layout == "A") & (width == 10)) | ((layout == "B") & (width == 12)),
            F.lit("too_short"),
        )
        .when(F.col("rule").isNull(), F.lit("notfound"))
        .when(~F.col("found"), F.lit("gamenotfound"))
        .when(
            ((layout == "A") & (width != LAYOUT_WIDTH["A"]))
            | ((layout == "B") & (width != LAYOUT_WIDTH["B"]))
            | _tab_in_kept_fields(),
            F.lit("bad_width"),
        )
    )
    return df.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def parse_lines(raw: DataFrame) -> DataFrame:
    """All per-line steps: raw lines in, one row per line out, with the typed
    play columns, ``reason`` and ``kept``.  ``offense`` is repaired;
    ``offense_raw`` keeps the field as written."""
    df = normalize_layouts(raw)
    df = classify_plays(df)
    df = extract_players(df)
    df = flag_events(df)
    df = kick_outcomes(df)
    df = parse_game_key(df)
    df = df.withColumn("offense_raw", F.col("offense"))
    df = repair_teams(df)
    df = split_rejects(df)
    return df.drop(FIELDS)


def reject_counts(parsed: DataFrame) -> DataFrame:
    """``reason, n``: rejected lines per reason; reasons without lines are absent."""
    return (
        parsed.filter(~F.col("kept"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )

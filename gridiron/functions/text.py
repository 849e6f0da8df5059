"""Text patterns and column helpers used to read play descriptions.

Spark evaluates these patterns with ``java.util.regex``: matching is
case-sensitive and ``\\s`` is ASCII whitespace.  A description is matched as a
whole, so ``.`` also stands for a line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Put before a pattern, lets ``.`` match every character.
ANY_TEXT = "(?s)"

# Name shapes found in descriptions.  Each run of ASCII letters may be empty.
#   NAME:    letters, optional dot, optional one whitespace, letters
#   DOTTED:  as NAME, with the dot required
#   INITIAL: capitals, dot, optional one whitespace, letters
NAME = r"[A-Za-z]*\.?\s?[A-Za-z]*"
DOTTED = r"[A-Za-z]*\.\s?[A-Za-z]*"
INITIAL = r"[A-Z]*\.\s?[A-Za-z]*"

# The fourteen description rules, in priority order: rule number, play type,
# a literal the text must contain (a cheap first test, or None) and the
# pattern that decides the match (None when the literal alone decides).
PLAY_RULES: list[tuple[int, str, str | None, str | None]] = [
    (1, "PASS", "pass", r"pass.*incomplete"),
    (2, "INTERCEPTION", "INTERCEPTED by ", r"\..*intended for.*INTERCEPTED by "),
    (3, "PASS", "pass", r"pass.*to [A-Z]*\."),
    (4, "PUNT", "punts", r"\.\s?[A-Za-z]*\s*punts.*to.*\."),
    (5, "KICKOFF", "kicks", r"\.\s?[A-Za-z]*\s*kicks.*from"),
    (6, "SPIKE", "spiked the ball", None),
    (7, "FIELDGOAL", "field goal", r"\..*field goal"),
    (8, "EXTRAPOINT", "extra point", None),
    (9, "SACK", "sacked", r"sacked.*\."),
    (10, "KNEEL", "kneels", None),
    (11, "REVIEW", "play under review", None),
    (12, "SCRAMBLE", "scrambles", None),
    (13, "END", "END ", r"END [QUARTEGM|]"),
    (14, "RUN", None, r"[tofr|]"),
]

PLAY_TYPES: list[str] = [label for _, label, _, _ in PLAY_RULES]

# Event words, matched in exactly this upper case anywhere in the text.
PENALTY_WORD = "PENALTY"
FUMBLE_WORD = "FUMBLES"
TOUCHDOWN_WORD = "TOUCHDOWN"

# Lower-cased phrases that mark a kick as not good.
KICK_FAILED_PHRASES = ["no good", "missed", "blocked"]

# Game id: digits, '_', away capitals, '@', home capitals; each part may be empty.
GAME_KEY = r"([0-9]*)_([A-Z]*)@([A-Z]*)"

# Whole-field number shapes.  \A and \z anchor at the very ends, so a trailing
# carriage return makes the field unreadable.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[0-9]+(\.[0-9]+)?\z"

# Quarter clock that opens a description, e.g. "(6:32)" or "(:20)".
OPENING_CLOCK = r"\A\(([0-9]*):([0-9][0-9])\)"


def int_field(c: Column) -> Column:
    """The text read as an optionally signed decimal integer, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def float_field(c: Column) -> Column:
    """The text read as digits with an optional fraction, as a float, else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("float"))


def extract(c: Column, pattern: str, group: int = 1) -> Column:
    """Group of the leftmost match of ``pattern``; '' when it does not match."""
    return F.regexp_extract(c, ANY_TEXT + pattern, group)


def strip_whitespace(c: Column) -> Column:
    """Removes every whitespace character."""
    return F.regexp_replace(c, r"\s", "")


def matches_rule(c: Column, needle: str | None, pattern: str | None) -> Column:
    """Whether a description matches one rule of ``PLAY_RULES``."""
    if pattern is None:
        return c.contains(needle)
    if needle is None:
        return c.rlike(ANY_TEXT + pattern)
    return c.contains(needle) & c.rlike(ANY_TEXT + pattern)


def as_int(c: Column) -> Column:
    """A long value as an int, NULL when it does not fit."""
    return F.when(c.between(-(2**31), 2**31 - 1), c.cast("int"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

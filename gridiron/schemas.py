"""Fixed schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "float": FloatType(),
}

# The enriched plays table, in its published column order.
PLAYS_FIELDS: list[tuple[str, str]] = [
    ("game", "string"),
    ("quarter", "int"),
    ("gameminutes", "int"),
    ("gameseconds", "int"),
    ("offense", "string"),
    ("defense", "string"),
    ("down", "int"),
    ("yardstogo", "int"),
    ("yardline", "int"),
    ("playdesc", "string"),
    ("offensescore", "int"),
    ("defensescore", "int"),
    ("year", "int"),
    ("qb", "string"),
    ("offensiveplayer", "string"),
    ("defensiveplayer1", "string"),
    ("defensiveplayer2", "string"),
    ("penalty", "boolean"),
    ("fumble", "boolean"),
    ("incomplete", "boolean"),
    ("isgoalgood", "boolean"),
    ("playtype", "string"),
    ("hometeam", "string"),
    ("awayteam", "string"),
    ("dateplayed", "string"),
    ("playid", "string"),
    ("touchdown", "boolean"),
    ("kickdistance", "string"),
    ("winner", "string"),
    ("hometeamscore", "int"),
    ("awayteamscore", "int"),
]

PLAYS_COLUMNS: list[str] = [name for name, _ in PLAYS_FIELDS]

PLAYS_SCHEMA = StructType(
    [StructField(name, _TYPES[kind], True) for name, kind in PLAYS_FIELDS]
)

# The 13 columns both raw layouts share once they are aligned.
LINE_FIELDS: list[tuple[str, str]] = PLAYS_FIELDS[:13]
LINE_COLUMNS: list[str] = [name for name, _ in LINE_FIELDS]

SALARY_FIELDS: list[tuple[str, str]] = [
    ("name", "string"),
    ("pos", "string"),
    ("team", "string"),
    ("salary", "float"),
    ("year", "int"),
]

SALARY_COLUMNS: list[str] = [name for name, _ in SALARY_FIELDS]

SALARIES_SCHEMA = StructType(
    [StructField(name, _TYPES[kind], True) for name, kind in SALARY_FIELDS]
)

# Column comments published with the plays table.
PLAYS_COMMENTS: dict[str, str] = {
    "game": "Game id, date_AWAY@HOME",
    "quarter": "Game quarter; 5 is overtime",
    "gameminutes": "Minutes left in the game",
    "gameseconds": "Seconds part of the time left in the game",
    "offense": "Team on offense",
    "defense": "Team on defense",
    "down": "Down number",
    "yardstogo": "Yards needed for a first down",
    "yardline": "Yard line where the ball is",
    "playdesc": "Original description of the play",
    "offensescore": "Offense score before the play",
    "defensescore": "Defense score before the play",
    "year": "Season",
    "qb": "Passer, punter or place kicker",
    "offensiveplayer": "Receiver, runner, kickoff kicker or sacked passer",
    "defensiveplayer1": "Defensive player named in the play",
    "defensiveplayer2": "Second defensive player",
    "penalty": "The play had a penalty",
    "fumble": "The play had a fumble",
    "incomplete": "The play was an incomplete pass",
    "isgoalgood": "A field goal or extra point that was good",
    "playtype": "Play type label",
    "hometeam": "Home team",
    "awayteam": "Away team",
    "dateplayed": "Date part of the game id",
    "playid": "Play id, file prefix and running number",
    "touchdown": "The play had a touchdown",
    "kickdistance": "Field goal distance as written",
    "winner": "Team that won the game",
    "hometeamscore": "Inferred final home score",
    "awayteamscore": "Inferred final away score",
}

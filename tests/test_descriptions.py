"""Description rules, player extraction, event flags and kick outcomes.

Every description below is made up for the test; the expected values were
traced by hand from the rules.
"""

import pytest

from gridiron.operators import parse

from helpers import line_a, raw_lines

# description, rule, playtype, expected non-default values
CASES = [
    ("(9:10) Q.Arm pass incomplete short left to R.Hand.", 1, "PASS",
     {"qb": "Q.Arm", "incomplete": True}),
    ("(8:00) Q.Arm pass deep intended for R.Hand INTERCEPTED by D.Hawk at TB 20.", 2,
     "INTERCEPTION", {"qb": "Q.Arm", "defensiveplayer1": "D.Hawk"}),
    ("(7:30) Q. Arm pass short right to R.Hand to TB 30 for 9 yards (D.Hawk).", 3, "PASS",
     {"qb": "Q.Arm", "offensiveplayer": "R.Hand"}),
    ("(7:00) Q.Arm pass to R.Hand for 5 yards. Lateral to L.Legs for 20 yards TOUCHDOWN.", 3,
     "PASS", {"qb": "Q.Arm", "offensiveplayer": "L.Legs", "touchdown": True}),
    ("(6:40) Q.Arm pass to R.Hand INTERCEPTED by D.Hawk.", 3, "PASS",
     {"qb": "Q.Arm", "offensiveplayer": "R.Hand"}),
    ("(6:00) P.Foot punts 45 yards to TB 10. R.Hand ran out.", 4, "PUNT", {"qb": "P.Foot"}),
    ("K.Boot kicks 65 yards from TA 35 to end zone.", 5, "KICKOFF",
     {"offensiveplayer": "K.Boot"}),
    ("(:20) Q.Arm spiked the ball.", 6, "SPIKE", {"qb": "Q.Arm"}),
    ("(:03) K.Boot 47 yard field goal is GOOD.", 7, "FIELDGOAL",
     {"qb": "K.Boot", "kickdistance": "47", "isgoalgood": True}),
    ("(:03) K.Boot 52 yard field goal is No Good.", 7, "FIELDGOAL",
     {"qb": "K.Boot", "kickdistance": "52"}),
    ("(:03) K.Long-Boot 40 yard field goal is BLOCKED.", 7, "FIELDGOAL", {"qb": "K.Long"}),
    ("K.Boot extra point is GOOD.", 8, "EXTRAPOINT", {"qb": "K.Boot", "isgoalgood": True}),
    ("(Kick) K.Boot extra point MISSED.", 8, "EXTRAPOINT", {}),
    ("(5:00) Q.Arm sacked at TA 20 for -7 yards (D.Hawk).", 9, "SACK",
     {"defensiveplayer1": "."}),
    ("Q.Arm sacked at TA 20 for -7 yards (D.Hawk)", 9, "SACK",
     {"offensiveplayer": "Q.Arm", "defensiveplayer1": ".Hawk"}),
    ("(:30) Q.Arm kneels to TA 19.", 10, "KNEEL", {"qb": "Q.Arm"}),
    ("Previous play under review", 11, "REVIEW", {}),
    ("(4:00) Q.Arm scrambles left for 6 yards. FUMBLES.", 12, "SCRAMBLE",
     {"qb": "Q.Arm", "fumble": True}),
    ("END QUARTER 1", 13, "END", {}),
    ("L.Legs up the middle for 3 yards (D.Hawk).", 14, "RUN", {"offensiveplayer": "L.Legs"}),
    ("(3:00) L.Legs up the middle for 3 yards.", 14, "RUN", {}),
    ("Q.Arm sacked for -7 yards", 14, "RUN", {"offensiveplayer": "Q.Arm"}),
    ("PENALTY on TA False Start 5 yards.", 14, "RUN",
     {"offensiveplayer": "PENALTYon", "penalty": True}),
    ("(2:00) L.Legs up the middle, touchdown in lower case.", 14, "RUN", {}),
]

DEFAULTS = {
    "qb": "", "offensiveplayer": "", "defensiveplayer1": "", "defensiveplayer2": "",
    "penalty": False, "fumble": False, "touchdown": False, "incomplete": False,
    "isgoalgood": False, "kickdistance": "",
}


@pytest.fixture(scope="module")
def parsed(spark):
    values = [line_a(desc.replace(",", ";")) for desc, *_ in CASES]
    rows = parse.parse_lines(raw_lines(spark, values)).orderBy("line_no").collect()
    return rows


@pytest.mark.parametrize("index", range(len(CASES)))
def test_description_case(parsed, index):
    desc, rule, playtype, expected = CASES[index]
    row = parsed[index]
    assert row["kept"], (desc, row["reason"])
    assert row["rule"] == rule
    assert row["playtype"] == playtype
    for column, default in DEFAULTS.items():
        assert row[column] == expected.get(column, default), (desc, column)


def test_no_rule_is_notfound(spark):
    row = parse.parse_lines(raw_lines(spark, [line_a("END OF GAME")])).first()
    assert row["rule"] is None and row["playtype"] is None
    assert row["reason"] == "notfound"


def test_whitespace_and_long_text(spark):
    # A description thousands of characters long, made up for the test.
    filler = " and then" * 2000
    values = [line_a("(1:00) Q.\tArm pass incomplete" + filler)]
    row = parse.parse_lines(raw_lines(spark, values)).first()
    assert row["rule"] == 1
    assert row["qb"] == "Q.Arm"
    assert row["reason"] == "bad_width"  # a tab in a kept field


def test_line_breaks_inside_a_description_are_text(spark):
    # Made-up descriptions with line breaks of several kinds.
    rows = [(f"A.Arm pass{b}short incomplete",) for b in ("\r", "\n", "\x85", " ")]
    parsed = parse.classify_plays(spark.createDataFrame(rows, "playdesc string"))
    assert {(r["rule"], r["playtype"]) for r in parsed.collect()} == {(1, "PASS")}

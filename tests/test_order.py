"""Reports with a defined order return their rows in that order."""

import functools
import os

import pytest

from gridiron.plans import jobs

ASC, DESC = 1, -1

# Sort keys of each ordered report: (column, direction).
ORDERED = {
    "best_pressure_kickers": [("perc", DESC), ("att", DESC)],
    "best_pressure_kickers_era": [("perc", DESC), ("att", DESC)],
    "defender_interceptions": [("year", ASC), ("interceptions", DESC), ("defender", ASC)],
    "fourth_down_choices": [("yardstogo", ASC)],
    "kicker_careers": [("year", ASC), ("fgperc", DESC)],
    "kicker_distance_profile": [("qb", ASC), ("band", ASC)],
    "kicker_pressure_splits": [("perc_diff", DESC), ("qb", ASC)],
    "late_game_kicker_careers": [("fgperc", DESC)],
    "passer_interception_rates": [("int_rate", DESC), ("qb", ASC)],
    "payroll_by_position": [("salperpos", DESC)],
    "penalty_rates": [("year", ASC), ("penalty_rate", DESC), ("offense", ASC)],
    "salary_history": [("name", DESC), ("year", ASC)],
    "third_down_mix": [("yardstogo", ASC), ("percentage", ASC), ("playtype", ASC)],
    "two_minute_passing": [("comp_rate", DESC), ("qb", ASC)],
}


def _compare(a, b, keys):
    # Spark's defaults: NULLs first when ascending, last when descending.
    for column, direction in keys:
        x, y = a[column], b[column]
        if x == y:
            continue
        if x is None:
            return -1 if direction == ASC else 1
        if y is None:
            return 1 if direction == ASC else -1
        return direction * (-1 if x < y else 1)
    return 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_in_order(spark, data_root, folder, name):
    rows = getattr(jobs, name)(spark, os.path.join(data_root, folder)).collect()
    keys = ORDERED[name]
    expected = sorted(rows, key=functools.cmp_to_key(lambda a, b: _compare(a, b, keys)))
    assert [[r[c] for c, _ in keys] for r in rows] == [[r[c] for c, _ in keys] for r in expected]

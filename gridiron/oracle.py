"""DuckDB statements that state what the jobs return, for cross-checking.

Each statement runs over the raw tables registered as views under their own
names (``play_lines``, ``salary_lines``, ``watch_names``) and is written
independently of the Spark plans: ``operators/lines.sql`` parses the raw
lines with DuckDB's functions and the longer, unsimplified description
patterns, ``operators/plays.sql`` numbers plays and infers results with
window functions, and each job's own SQL file (``<job>.sql`` beside the
job's code) states its result as joins of separately filtered counts, a
formulation independent of the single aggregates the jobs use.
"""

from __future__ import annotations

from importlib import resources

# Folders holding one ``<job>.sql`` file per job, beside the job's code.
SQL_PACKAGES = ["gridiron.operators", "gridiron.sources", "gridiron.reports", "gridiron.streaming"]
SHARED = {"plays.sql", "salaries.sql"}


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8")


def job_sql() -> dict[str, str]:
    """Job name to the body of its SQL (over the shared relations)."""
    bodies = {}
    for package in SQL_PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql") and entry.name not in SHARED:
                bodies[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return bodies

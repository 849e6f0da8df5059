"""Full refresh: raw play logs to published tables.

Layout of a published version, a folder of its own under the output folder:

* ``plays/``: the 31-column plays table, Parquet partitioned by season;
* ``quarantine/``: every rejected raw line with its reason;
* ``reject_counts/``: rejected lines per reason;
* ``salaries/``: the typed salaries table.

All tables of a run become current together, once the last one is written, and
the queryable ``plays`` and ``salaries`` tables are registered after that.  Earlier
versions stay as they are (``sources.versions``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..sources.plays_io import read_plays, register_tables, save_plays
from ..sources.salaries import read_salaries
from ..sources.versions import new_version, publish
from .build import Ingest, write_ingest
from .files import Files


@dataclass
class EtlOutput:
    plays_path: str
    quarantine_path: str
    reject_counts_path: str
    salaries_path: str | None


def output_paths(root: str) -> EtlOutput:
    return EtlOutput(
        plays_path=f"{root}/plays",
        quarantine_path=f"{root}/quarantine",
        reject_counts_path=f"{root}/reject_counts",
        salaries_path=f"{root}/salaries",
    )


def run_etl(
    spark: SparkSession,
    raw_lines: DataFrame,
    salary_lines: DataFrame | None,
    out_dir: str,
    register: bool = True,
    parsed: Ingest | None = None,
) -> EtlOutput:
    """Parses every raw line, writes plays, quarantine, reject counts and
    salaries as the current version of ``out_dir``, then registers ``plays`` and
    ``salaries``.

    The parsed lines are written once to a staging folder of the run under
    ``out_dir``, so each line is parsed once although three outputs derive
    from it; the folder is removed at the end.  Plays are written to their
    published place only.  ``parsed`` is an ingest of the same lines the caller
    already holds, and then keeps.
    """
    version = new_version(out_dir)
    paths = output_paths(version)
    staging = None if parsed is not None else f"{out_dir.rstrip('/')}/_parsed-{uuid.uuid4().hex}"
    try:
        run = parsed if parsed is not None else write_ingest(raw_lines, staging, keep_plays=False)
        run.rejects().write.parquet(paths.quarantine_path)
        run.reject_counts().coalesce(1).write.parquet(paths.reject_counts_path)
        save_plays(run.plays, paths.plays_path)
        if salary_lines is not None:
            read_salaries(salary_lines).write.parquet(paths.salaries_path)
        else:
            paths.salaries_path = None
        publish(spark, version)
    finally:
        if staging is not None:
            Files(spark).remove_made(staging)
    if register:
        register_tables(spark, paths.plays_path, paths.salaries_path)
    return paths


def published_plays(spark: SparkSession, out: EtlOutput) -> DataFrame:
    """The plays table a run published, in column order."""
    return read_plays(spark, out.plays_path, "parquet")

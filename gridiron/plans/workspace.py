"""Tables of one data folder, parsed once per Spark application.

A data folder holds the raw tables ``play_lines``, ``salary_lines`` and
``watch_names`` as Parquet.  Reports over plays share one ingest: the first
time they are needed, the parsed lines and the numbered plays are written as
Parquet tables to a new folder under the shared checkpoint location, and
every later report in the same application reads them back, pruned to its
columns.  The tables survive the loss of any executor.
"""

from __future__ import annotations

import threading
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.settings import PACKED_TABLES, settings
from ..operators.games import distinct_plays, field_goals, kicks, repeated_hashes
from ..sources.raw import lines_from_table
from ..sources.salaries import read_salaries
from .build import Ingest, write_ingest
from .files import Files

PLAY_LINES = "play_lines"
SALARY_LINES = "salary_lines"
WATCH_NAMES = "watch_names"
# Up to so many hashes of repeated plays, some 250 MB, are sent to every executor.  With more,
# all plays are shuffled to find the copies.
BROADCAST_HASHES = 5_000_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class Workspace:
    """Lazily built DataFrames over the raw tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.data_dir, name))

    @property
    def raw_lines(self) -> DataFrame:
        return lines_from_table(self.table(PLAY_LINES))

    @cached_property
    def ingest(self) -> Ingest:
        return write_ingest(self.raw_lines, work_dir(self.spark, "ingest"))

    @property
    def lines(self) -> DataFrame:
        return self.ingest.lines

    @property
    def plays(self) -> DataFrame:
        return self.ingest.plays

    @cached_property
    def distinct_plays(self) -> DataFrame:
        """Each play once, written beside the ingest's tables for all jobs that use it."""
        path, hashes = (f"{self.ingest.folder}/{name}" for name in ("distinct", "repeated"))
        repeated_hashes(self.plays).write.parquet(hashes)
        repeated = self.spark.read.parquet(hashes)
        few = repeated.count() <= BROADCAST_HASHES
        with settings(self.spark, PACKED_TABLES):
            distinct_plays(self.plays, repeated if few else None).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def distinct_kicks(self) -> DataFrame:
        """Each field goal and extra point once, written beside the ingest's tables.

        Kicks are few among the plays, and copies of a kick are kicks, so no other play has to
        be compared.
        """
        path = f"{self.ingest.folder}/kicks"
        with settings(self.spark, PACKED_TABLES):
            distinct_plays(kicks(self.plays)).write.parquet(path)
        return self.spark.read.parquet(path)

    @property
    def fgs(self) -> DataFrame:
        return field_goals(self.plays)

    @property
    def salary_lines(self) -> DataFrame:
        return self.table(SALARY_LINES)

    @property
    def salaries(self) -> DataFrame:
        return read_salaries(self.salary_lines)

    @property
    def watch_names(self) -> DataFrame:
        return self.table(WATCH_NAMES)


_lock = threading.Lock()
_workspaces: dict[tuple, Workspace] = {}


def workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """The shared ``Workspace`` of ``data_dir`` in this Spark application, for
    its play-log files as they are now: new or changed files get a new one."""
    stamps = Files(spark).stamps(table_path(data_dir, PLAY_LINES))
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), stamps)
    with _lock:
        ws = _workspaces.get(key)
        if ws is None:
            ws = Workspace(spark, data_dir)
            _workspaces[key] = ws
        return ws


def release(spark: SparkSession) -> None:
    """Forgets every workspace of this application and removes the tables
    their ingests wrote."""
    app = spark.sparkContext.applicationId
    with _lock:
        for key in [k for k in _workspaces if k[0] == app]:
            ws = _workspaces.pop(key)
            if "ingest" in ws.__dict__:
                ws.ingest.unpersist()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for ``purpose`` under a shared location.

    The location is the checkpoint folder the cluster names in
    ``spark.checkpoint.dir`` (or that ``SparkContext.setCheckpointDir`` set),
    else the SQL warehouse folder; output written there survives the loss of
    any executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/gridiron/{purpose}/{uuid.uuid4().hex}"

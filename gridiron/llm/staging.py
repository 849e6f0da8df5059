"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..plans.files import Files
from ..plans.workspace import work_dir

# Lists that new folders are entered in, see ``listed``.
_lists: list[list[str]] = []


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to a new folder and reads it back.

    Later steps start from the files: nothing is computed twice, a lost
    executor costs a re-read, and the planner knows the table's real size, so
    it broadcasts the table only when that is small.
    """
    path = work_dir(df.sparkSession, purpose)
    for folders in _lists:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def listed(folders: list[str]) -> Iterator[None]:
    """Enters every folder that ``stage`` makes meanwhile in ``folders``."""
    _lists.append(folders)
    try:
        yield
    finally:
        _lists.remove(folders)


def remove_listed(spark: SparkSession, folders: list[str]) -> None:
    """Removes folders that ``listed`` entered, once nothing reads them any more."""
    while folders:
        Files(spark).remove_made(folders.pop())


def schema_of(df: DataFrame) -> StructType:
    """A copy of the schema: ``add`` would change the DataFrame's own."""
    return StructType(list(df.schema))

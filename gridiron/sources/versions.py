"""Outputs that are replaced as a whole.

Every write of an output goes to a new folder below the output's path, and a marker file,
created last, makes that folder the current version.  Until then readers see the version
before, so a write that stops half-way does no harm.  Nothing that exists is changed or
removed; folders of earlier versions can be deleted once nobody reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..plans.files import Files

MARKERS = "_versions"


def new_version(path: str) -> str:
    """A folder for the next version of the output at ``path``."""
    return f"{path.rstrip('/')}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Makes a written version the current one."""
    root, _, name = version.rpartition("/")
    files = Files(spark)
    number = 1 + max((int(marker.partition(".")[0]) for marker in files.names(f"{root}/{MARKERS}")), default=0)
    files.create_empty(f"{root}/{MARKERS}/{number:010d}.{name}")


def current(spark: SparkSession, path: str) -> str:
    """The folder that holds the output's current version: ``path`` itself if it was
    written without versions."""
    root = path.rstrip("/")
    markers = Files(spark).names(f"{root}/{MARKERS}")
    return f"{root}/{max(markers).partition('.')[2]}" if markers else root

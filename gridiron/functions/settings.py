"""Spark settings that hold for a part of a job only."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM never compiles a method of more than 8,000 bytes of code, and Spark makes one larger
# method of the whole parse.  With this limit Spark generates small methods instead, which run
# more than twice as fast.
COMPILED_PARSE = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Rows go straight to the files of up to so many partitions at once.  Otherwise Spark first
# sorts all rows of a task by partition, and wide rows don't fit in memory for that.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# Play descriptions take a third less room this way than with Spark's usual codec.  The level
# saves another tenth, for little time beside that of the parse.
PACKED_TABLES = {"spark.sql.parquet.compression.codec": "zstd", "parquet.compression.codec.zstd.level": "6"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Sets ``values`` for what runs inside the block, then puts back what was set before."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

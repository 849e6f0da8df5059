from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

RAW_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("value", StringType(), False),
        StructField("file_time", TimestampType(), True),
    ]
)

T0 = dt.datetime(2005, 9, 12, 6, 0, 0)


def raw_lines(spark: SparkSession, values: list[str], file_name: str = "2005_week01.csv",
              file_time: dt.datetime = T0) -> DataFrame:
    rows = [(file_name, i + 1, v, file_time) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def raw_files(spark: SparkSession, files: dict[str, list[str]],
              times: dict[str, dt.datetime] | None = None) -> DataFrame:
    rows = []
    for name, values in files.items():
        when = (times or {}).get(name, T0)
        rows += [(name, i + 1, v, when) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def line_a(desc: str, game: str = "20050911_TA@TB", quarter="1", minutes="50", seconds="0",
           offense="TA", defense="TB", down="1", togo="10", yardline="50",
           own="0", other="0", year="2005") -> str:
    """A layout-A line (13 fields) made up for tests."""
    return ",".join([game, quarter, minutes, seconds, offense, defense, down, togo, yardline,
                     desc, own, other, year])


def line_b(desc: str, game: str = "20050911_TA@TB", quarter="1", minutes="50", seconds="0",
           offense="TA", defense="TB", down="1", togo="10", yardline="50",
           own="0", other="0", year="2010") -> str:
    """A layout-B line (18 fields) made up for tests."""
    return ",".join([game, quarter, minutes, seconds, offense, defense, down, togo, yardline,
                     "", "0", desc, "", "", "0", own, other, year])


def rows_as_set(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)

"""Writing, reading and registering the plays and salaries tables.

The plays table is published in two forms:

* tab-separated text with the 31 columns in order, no header and no quoting,
  for interchange with tools that read delimited files;
* Parquet partitioned by season, for analysis: filters on ``year`` prune
  whole partitions and every other filter is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.settings import PACKED_TABLES, UNSORTED_WRITE, settings
from ..schemas import PLAYS_COLUMNS, PLAYS_COMMENTS, PLAYS_FIELDS, PLAYS_SCHEMA, SALARY_FIELDS
from .versions import current, new_version, publish

# Text options that keep strings exactly: nothing is trimmed or quoted, an
# empty string is written as nothing and NULL as \N.
TSV_WRITE_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": "",
    "escape": "",
    "emptyValue": "",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

TSV_READ_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": "\u0000",
    "escape": "\u0000",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
}


def write_plays(plays: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes the plays table as the current version of the output at ``path``, in place
    of any earlier one (see ``versions``).

    ``fmt='tsv'``: one line per play, 31 tab-separated columns in order,
    booleans as true/false.  ``fmt='parquet'``: partitioned by ``year``, a
    NULL season getting its own partition.
    """
    version = new_version(path)
    save_plays(plays, version, fmt)
    publish(plays.sparkSession, version)


def save_plays(plays: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Writes the plays table to a folder that does not exist yet."""
    ordered = plays.select(*PLAYS_COLUMNS)
    if fmt == "tsv":
        ordered.write.options(**TSV_WRITE_OPTIONS).csv(folder)
    elif fmt == "parquet":
        with settings(plays.sparkSession, UNSORTED_WRITE | PACKED_TABLES):
            ordered.write.partitionBy("year").parquet(folder)
    else:
        raise ValueError(f"unknown plays format: {fmt!r}")


def read_plays(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of the current version of a written plays table, columns in
    published order.

    Text is read by position against the fixed schema, never inferred: a
    field that does not parse as its type is NULL, surplus fields are ignored
    and missing ones are NULL.  An empty string field reads as '' and \\N as
    NULL.
    """
    path = current(spark, path)
    if fmt == "tsv":
        lines = spark.read.option("lineSep", "\n").text(path)
        fields = F.split(F.col("value"), "\t", -1)
        columns = []
        for i, (name, kind) in enumerate(PLAYS_FIELDS):
            text = F.get(fields, i)
            text = F.when(text != "\\N", text)
            if kind == "string":
                value = text
            elif kind == "int":
                from ..functions.text import int_field

                value = int_field(text)
            else:
                value = F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
            columns.append(value.cast(PLAYS_SCHEMA[name].dataType).alias(name))
        return lines.select(*columns)
    if fmt == "parquet":
        return spark.read.schema(PLAYS_SCHEMA).parquet(path).select(*PLAYS_COLUMNS)
    raise ValueError(f"unknown plays format: {fmt!r}")


def register_tables(
    spark: SparkSession,
    plays_path: str,
    salaries_path: str | None = None,
    plays_name: str = "plays",
    salaries_name: str = "salaries",
) -> None:
    """Drops and recreates the queryable ``plays`` (and ``salaries``) tables
    over files already written, with column comments.  The files stay when a
    table is dropped."""
    plays_cols = ", ".join(
        f"`{name}` {kind.upper()} COMMENT '{PLAYS_COMMENTS[name]}'" for name, kind in PLAYS_FIELDS
    )
    spark.sql(f"DROP TABLE IF EXISTS `{plays_name}`")
    spark.sql(
        f"CREATE TABLE `{plays_name}` ({plays_cols}) USING parquet "
        f"PARTITIONED BY (`year`) LOCATION '{plays_path}'"
    )
    spark.sql(f"MSCK REPAIR TABLE `{plays_name}`")
    if salaries_path is not None:
        salary_cols = ", ".join(f"`{name}` {kind.upper()}" for name, kind in SALARY_FIELDS)
        spark.sql(f"DROP TABLE IF EXISTS `{salaries_name}`")
        spark.sql(
            f"CREATE TABLE `{salaries_name}` ({salary_cols}) USING parquet "
            f"LOCATION '{salaries_path}'"
        )

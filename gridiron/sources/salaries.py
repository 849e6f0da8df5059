"""Player salary lines: ``name,pos,team,salary,year``, comma-separated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx

# Positions a clean salary line may name, exactly as written.
POSITIONS = ["QB", "RB", "WR", "TE", "K", "P", "LS", "LB", "CB", "S", "DE", "DT", "OL"]

SALARY_FIELD_COUNT = 5


def read_salary_text(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value`` for every line of the salary files."""
    from .raw import read_text_lines

    return read_text_lines(spark, path).select("file_name", "line_no", "value")


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", F.split(F.col("value"), ",", -1))


def _typed_columns() -> list[Column]:
    def field(i: int) -> Column:
        return F.get(F.col("_fields"), i)

    return [
        field(0).alias("name"),
        field(1).alias("pos"),
        field(2).alias("team"),
        tx.float_field(field(3)).alias("salary"),
        tx.int_field(field(4)).alias("year"),
    ]


def read_salaries(lines: DataFrame) -> DataFrame:
    """Typed salaries: one row per line, header lines included.

    Fields 0-4 are name, pos, team, salary and year; a missing field is NULL
    and surplus fields are ignored.  Strings stay exactly as written.  A
    salary that is not digits with an optional fraction (empty, 'N/A', '$1')
    and a year that is not an integer read as NULL.
    """
    return _split(lines).select(*_typed_columns())


def salary_parse_issues(lines: DataFrame) -> DataFrame:
    """Salary lines that do not read cleanly, with the list of their issues.

    Issues, in order: ``fields`` (not exactly 5 fields), ``salary`` (salary
    reads as NULL), ``year`` (year reads as NULL) and ``pos`` (not one of the
    known positions exactly).  Lines without issues are absent.
    """
    df = _split(lines).select("file_name", "line_no", "value", "_fields", *_typed_columns())
    issues = F.array_compact(
        F.array(
            F.when(F.size("_fields") != SALARY_FIELD_COUNT, F.lit("fields")),
            F.when(F.col("salary").isNull(), F.lit("salary")),
            F.when(F.col("year").isNull(), F.lit("year")),
            F.when(
                ~F.coalesce(F.col("pos").isin(*POSITIONS), F.lit(False)), F.lit("pos")
            ),
        )
    )
    return (
        df.select("file_name", "line_no", "value", issues.alias("issues"))
        .filter(F.size("issues") > 0)
    )


def mend_salaries(lines: DataFrame) -> DataFrame:
    """Every salary line with its five typed columns, mended, and ``good``: whether it is one
    salary.

    A trailing carriage return and spaces around fields are dropped.  Where a comma cut an
    amount in two ('$1,200000'), its parts are joined again.  Positions are upper-cased.  A
    good line has five fields, a known position, an integer year, and a salary that is a
    number, or is empty or 'N/A' and reads as NULL.
    """
    raw = F.transform(F.split(F.regexp_replace("value", r"\r\z", ""), ",", -1), lambda field: F.trim(field))
    cut = (F.size("_raw") == SALARY_FIELD_COUNT + 1) & F.get("_raw", 3).startswith("$")
    joined = F.concat(F.slice("_raw", 1, 3), F.array(F.concat(F.get("_raw", 3), F.get("_raw", 4))), F.slice("_raw", 6, 1))
    amount = F.regexp_replace(F.get("_fields", 3), r"\A\$", "")
    mended = (
        lines.select("file_name", "line_no", "value", raw.alias("_raw"))
        .withColumn("_fields", F.when(cut, joined).otherwise(F.col("_raw")))
        .select(
            "file_name", "line_no", "value", F.size("_fields").alias("_count"), amount.alias("_amount"),
            F.get("_fields", 0).alias("name"), F.upper(F.get("_fields", 1)).alias("pos"),
            F.get("_fields", 2).alias("team"), tx.float_field(amount).alias("salary"),
            tx.int_field(F.get("_fields", 4)).alias("year"),
        )
    )
    good = (
        (F.col("_count") == SALARY_FIELD_COUNT)
        & F.col("pos").isin(*POSITIONS)
        & F.col("year").isNotNull()
        & (F.col("salary").isNotNull() | F.col("_amount").isin("", "N/A"))
    )
    return mended.withColumn("good", F.coalesce(good, F.lit(False))).drop("_count", "_amount")


def clean_salaries(mended: DataFrame) -> DataFrame:
    """``file_name, line_no, name, pos, team, salary, year, copies``: each different salary
    among the good lines of ``mend_salaries`` once, where it first stands, with the number of
    lines that state it."""
    first = F.min(F.struct("file_name", "line_no")).alias("first")
    salary = ["name", "pos", "team", "salary", "year"]
    once = mended.where("good").groupBy(*salary).agg(first, F.count(F.lit(1)).alias("copies"))
    return once.select("first.file_name", "first.line_no", *salary, "copies")

"""Quality rules whose limits follow the text of each language and source.

Every document is measured once.  The distribution of each measure is kept as
one quantile sketch per (language, source).  A document is rejected when it lies
far outside what its source usually holds, so no limit is a fixed number that
suits one language and fails another.  Everything is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

# Characters that end a word, and the same as a pattern.
SPACE = " \t\n\u000b\f\r"
SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Measures that limits are derived for; each is a share or a mean per document.
SHARES = ("symbol_share", "dup_line_share", "repeat_share", "word_length")
# Width of the steps that a sketch counts in, in the natural logarithm of the value.
STEP = 0.002


@dataclass(frozen=True)
class Rules:
    """Parameters of the rules.

    A document passes a measure while it is within ``reach`` times the distance
    from the median to the ``tail`` quantile of its group, or within ``slack``
    of the median (a group of near-equal texts rejects none of them).  Junk shifts
    the limits only where it is more than 1 - ``tail`` of a group, however large
    the group is.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    tail: float = 0.75
    reach: float = 3.0
    slack: tuple[float, ...] = (0.02, 0.5, 0.3, 2.0)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by runs of three words that occur twice or more."""
    runs = F.slice(
        F.transform(
            words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
        ),
        1,
        F.greatest(F.size(words) - 2, F.lit(0)),
    )

    def places(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda x, i: (x["h"] == F.get(ordered, i - 1)["h"]) | (x["h"] == F.get(ordered, i + 1)["h"]),
        )
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        widths = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, x: total + x)

    return _let(F.sort_array(runs), lambda ordered: _let(places(ordered), covered))


def measure(docs: DataFrame) -> DataFrame:
    """Adds ``_m``: the counts and shares of each text.  A null text counts as
    empty; an empty text has zeros everywhere."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counts = F.struct(
        _let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")
            ),
        ).alias("w"),
        F.char_length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(
            lines,
            lambda x: F.struct(
                F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")
            ),
        ).alias("l"),
    )

    def shares(c: Column) -> Column:
        def per(a: Column, b: Column) -> Column:
            return F.when(b > 0, a / b).otherwise(F.lit(0.0))

        n = c["w"]["n_words"]
        return F.struct(
            n.alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["l"]["dup"].alias("n_dup_lines"),
            c["w"]["n_repeat_words"].alias("n_repeat_words"),
            per(c["n_symbols"], c["word_chars"]).alias("symbol_share"),
            per(c["l"]["dup"], c["l"]["n"]).alias("dup_line_share"),
            per(c["w"]["n_repeat_words"], n).alias("repeat_share"),
            per(c["word_chars"], n).alias("word_length"),
        )

    return docs.withColumn("_m", _let(counts, shares))


def limits(measured: DataFrame, rules: Rules) -> DataFrame:
    """Lowest and highest accepted value of every measure, for each (language,
    source) that occurs, nulls included.

    The sketch of a measure counts documents per step of its logarithm, so a
    quantile is off by half a STEP at most.  Counts add up to the same sketch in
    any order, so equal documents always get equal limits.
    """
    steps = [
        F.struct(F.lit(s).alias("measure"), F.round(F.ln(F.nullif(F.col("_m")[s], F.lit(0.0))) / STEP).alias("step"))
        for s in SHARES
    ]
    passing = measured.where(~base_failed(rules)).select("lang", "source", F.explode(F.array(*steps)).alias("at"))
    sketch = passing.groupBy("lang", "source", "at.measure", "at.step").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("lang", "source", "measure")
    ranked = sketch.select(
        "lang",
        "source",
        "measure",
        # A value of 0 has no logarithm; its step is null and sorts first.
        F.coalesce(F.exp(F.col("step") * STEP), F.lit(0.0)).alias("value"),
        (F.sum("n").over(whole.orderBy("step")) / F.sum("n").over(whole)).alias("rank"),
    )
    out = []
    for s, slack in zip(SHARES, rules.slack, strict=True):
        low, mid, high = (
            F.min(F.when((F.col("measure") == s) & (F.col("rank") >= q), F.col("value")))
            for q in (1 - rules.tail, 0.5, rules.tail)
        )
        out += [
            (mid - F.greatest(rules.reach * (mid - low), F.lit(slack))).alias(f"{s}_low"),
            (mid + F.greatest(rules.reach * (high - mid), F.lit(slack))).alias(f"{s}_high"),
        ]
    return ranked.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(*out)


def base_failed(rules: Rules) -> Column:
    """Too few words, or mostly repeated ones."""
    m = F.col("_m")
    return (m["n_words"] < rules.least_words) | (
        100 * m["n_repeat_words"] > rules.most_repeated_percent * m["n_words"]
    )


def judge(docs: DataFrame, rules: Rules = Rules(), keep_text: bool = True) -> DataFrame:
    """``docs`` with the counts of each text, ``base_failed`` and ``kept``.

    Needs ``text``, ``lang`` and ``source``; null languages or sources form
    groups of their own.  Rows are judged one by one, so repeated rows and
    repeated or null ids stay as they are, and columns of ``docs`` that have
    the name of an added column are replaced.  The measured documents are
    written once; ``keep_text=False`` leaves their text out of that table and of
    the result.
    """
    measured = measure(docs)
    measured = stage(measured if keep_text else measured.drop("text"), "measured")
    bounds = stage(limits(measured, rules), "limits")
    m = F.col("_m")
    within = F.lit(True)
    for s in SHARES:
        # A group without limits holds only documents that fail the base rules.
        inside = m[s].between(F.col(f"{s}_low"), F.col(f"{s}_high"))
        within = within & F.coalesce(inside, F.lit(False))
    joined = measured.join(
        bounds,
        measured["lang"].eqNullSafe(bounds["_lang"]) & measured["source"].eqNullSafe(bounds["_source"]),
        "left",
    )
    added = {c: m[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    added["base_failed"] = base_failed(rules)
    added["kept"] = ~base_failed(rules) & within
    return joined.withColumns(added).drop("_m", *bounds.columns)

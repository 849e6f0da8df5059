"""The ingest plan: raw lines to the enriched plays table.

Shuffles, in order: the raw lines by file and chunk, to number plays; a small count
per chunk and its running totals; and a partial aggregate by game for the last play.
Plays get their game's result without a shuffle unless there are very many games.

``write_ingest`` keeps a run as Parquet tables in a shared folder, for many
jobs over the same lines; ``ingest`` builds the same DataFrames lazily,
optionally persisted, for a single job or a bounded batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.settings import COMPILED_PARSE, PACKED_TABLES, settings
from ..operators import games, ids, parse
from ..schemas import PLAYS_COLUMNS
from .files import Files

# Columns of the plays table that carry the game's result.
RESULT_COLUMNS = ["winner", "hometeamscore", "awayteamscore"]
# Per-line columns of the plays table (all but the id and the game result).
PLAY_LINE_COLUMNS = [c for c in PLAYS_COLUMNS if c not in ("playid", *RESULT_COLUMNS)]
# Columns of kept lines that travel through the numbering shuffle.
KEPT_COLUMNS = ["file_name", "line_no", "file_time", "offense_raw", *PLAY_LINE_COLUMNS]

# Up to so many results, some 150 MB, are sent to every executor, which saves a shuffle of
# all plays.  More are joined by a shuffle.
BROADCAST_GAMES = 2_000_000


@dataclass
class Ingest:
    """The pieces of one ingest run.

    ``lines``: every raw line with its parsed columns, ``reason`` and ``kept``.
    ``kept``: kept lines with ``playid``.  ``results``: one row per finished
    game.  ``plays``: the 31-column table.
    """

    lines: DataFrame
    kept: DataFrame
    results: DataFrame
    plays: DataFrame
    folder: str | None = field(default=None)

    def rejects(self) -> DataFrame:
        """Quarantined lines: ``file_name, line_no, value, reason``."""
        return self.lines.filter(~F.col("kept")).select(
            "file_name", "line_no", "value", "reason"
        )

    def reject_counts(self) -> DataFrame:
        return parse.reject_counts(self.lines)

    def unpersist(self) -> None:
        """Releases the run: unpersists its DataFrames and removes the
        tables ``write_ingest`` wrote for it."""
        self.plays.unpersist()
        self.kept.unpersist()
        self.lines.unpersist()
        if self.folder is not None:
            Files(self.lines.sparkSession).remove_made(self.folder)


def spread(raw: DataFrame) -> DataFrame:
    """Raw lines spread over at least as many tasks as the cluster has cores.

    A scan of a few large row groups yields fewer tasks than cores, and the
    parse is CPU-bound, so such a scan is redistributed round-robin.  A scan
    that already has enough tasks is left as it is, with no shuffle.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def ingest(raw: DataFrame, persist: bool = True) -> Ingest:
    """Parses raw lines (``file_name, line_no, value, file_time``) into plays.

    With ``persist`` the parsed lines, the numbered kept lines and the plays
    are kept (memory, then disk): the regular expressions run once per line
    and the numbering once per play, even though plays, results, rejects and
    counts all derive from them.  Lost blocks are rebuilt from lineage.
    """
    lines = parse.parse_lines(spread(raw))
    if persist:
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    # Only the columns plays need travel through the numbering shuffle.
    kept = ids.assign_play_ids(lines.filter(F.col("kept")).select(*KEPT_COLUMNS))
    if persist:
        kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    results = games.game_results(games.last_play_per_game(kept))
    plays = games.attach_results(kept, results)
    if persist:
        plays = plays.persist(StorageLevel.MEMORY_AND_DISK)
    return Ingest(lines=lines, kept=kept, results=results, plays=plays)


def write_ingest(raw: DataFrame, location: str, keep_plays: bool = True) -> Ingest:
    """Parses raw lines once and keeps the run as Parquet tables in a new,
    uniquely named folder under ``location``, on storage every executor can
    reach.  ``Ingest.unpersist`` removes that folder, and only that folder.

    ``lines`` holds every line with its parsed columns, ``results`` one row per game with a
    result, and ``plays`` the 31-column table.  A line's description, which is most of its
    text, is not stored beside the text but cut from it when it is read.  Each table is written by one job and read
    back by the next, so a step reads only the columns it uses and no line is parsed twice.
    Written tables outlive the executors that wrote them and cut the lineage; losing an
    executor costs a re-read, never a second parse, and no executor holds a copy of the input.

    Lines are shuffled once, as raw text and before the parse makes them wide.  Play ids
    follow from their counts per chunk (``operators.ids``), so ``kept`` is a view of
    ``lines``.  ``plays`` stay in file order, in which equal values stand together and pack
    well; sorting such wide rows would spill.  Without ``keep_plays`` they are left to the
    caller to write, from the other tables.
    """
    spark = raw.sparkSession
    root = f"{location.rstrip('/')}/ingest-{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        with settings(spark, PACKED_TABLES):
            df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    with settings(spark, COMPILED_PARSE):
        parsed = ids.count_in_chunks(parse.parse_lines(ids.in_chunks(raw)))
        lines = written(parsed.drop("playdesc"), "lines").withColumn("playdesc", parse.description())
    kept = ids.play_ids_of_chunks(lines).select(*KEPT_COLUMNS, "playid")
    results = written(games.game_results(games.last_play_per_game(kept)), "results")
    few = results.count() <= BROADCAST_GAMES
    plays = games.attach_results(kept, F.broadcast(results) if few else results)
    if keep_plays:
        plays = written(plays, "plays")
    return Ingest(lines=lines.drop(ids.CHUNK, ids.NTH), kept=kept, results=results, plays=plays, folder=root)


def build_plays(raw: DataFrame) -> DataFrame:
    """The 31-column plays table from raw lines, without persisting."""
    return ingest(raw, persist=False).plays.select(*PLAYS_COLUMNS)

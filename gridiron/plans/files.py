"""File-system access through Hadoop, so any shared store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """Listings, marker files, and removal of folders a job made itself."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def names(self, path: str) -> list[str]:
        """Names of the files and folders in ``path``; none if it is missing."""
        p, fs = self._fs(path)
        return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []

    def create_empty(self, path: str) -> None:
        """Creates an empty file, which must not exist yet."""
        p, fs = self._fs(path)
        if not fs.createNewFile(p):
            raise FileExistsError(path)

    def stamps(self, path: str) -> tuple[tuple[str, int, int], ...]:
        """Path, size and modification time of every file under ``path``."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return ()
        found, listing = [], fs.listFiles(p, True)
        while listing.hasNext():
            f = listing.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        return tuple(sorted(found))

    def remove_made(self, path: str) -> None:
        """Removes a folder the caller created itself in this run."""
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

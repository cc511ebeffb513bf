"""Versioned tables on any Hadoop-compatible file system.

A table lives in a folder; each replace writes a new ``version=N`` subfolder
and readers take the highest version whose write committed (Spark's job
commit leaves a ``_SUCCESS`` marker).  A replace is therefore all or
nothing to readers: a stopped run leaves at most an uncommitted folder that
no reader picks, and a rerun simply commits a newer version.  A replace deletes
nothing; older versions stay until an operator prunes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.session import remove_dir

_VERSION = re.compile(r"^version=(\d+)$")


class EmptyInputError(ValueError):
    """Raised instead of replacing a table with an empty input."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """``(version, committed)`` of every version folder, ascending."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and m:
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(m.group(1)), bool(done)))
    return sorted(found)


def current_version_path(spark: SparkSession, path: str) -> str | None:
    committed = [v for v, done in _versions(spark, path) if done]
    return f"{path.rstrip('/')}/version={committed[-1]}" if committed else None


def read_current(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The latest committed version of the table at ``path``.

    Name the ``schema`` of a partitioned table: without rows it has no file
    to read one from, and partition values that look like numbers would
    become numbers.
    """
    found = current_version_path(spark, path)
    if found is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(found)


def stored_count(spark: SparkSession, path: str) -> int:
    """Row count of the latest committed version, read back from storage."""
    return read_current(spark, path).count()


def replace_table(df: DataFrame, path: str, allow_empty: bool = False, partition_by: str | None = None) -> int:
    """Publish ``df`` as the new contents of the table at ``path``; return the stored row count.

    An empty input is refused unless ``allow_empty``, so a failed upstream
    fetch cannot blank a table.  With ``partition_by`` each value gets its
    own sub-folder.  The count is read back from the written files, not
    taken from the plan.
    """
    spark = df.sparkSession
    if not allow_empty and df.isEmpty():
        raise EmptyInputError(f"refusing to replace {path} with an empty input")
    existing = _versions(spark, path)
    version = existing[-1][0] + 1 if existing else 0
    target = f"{path.rstrip('/')}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target).count()


def write_version(df: DataFrame, path: str, version: int) -> int:
    """Write ``df`` as version ``version`` of the table; a rerun of the same version replaces it.

    Used by streaming jobs with the micro-batch id as version: a batch
    replayed after a failure rewrites its own version with the same rows, so
    the table changes exactly once per batch.
    """
    target = f"{path.rstrip('/')}/version={version}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target).count()


def read_latest_before(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    """The latest committed version older than ``version``, or ``None`` when there is none."""
    older = [v for v, done in _versions(spark, path) if done and v < version]
    return spark.read.parquet(f"{path.rstrip('/')}/version={older[-1]}") if older else None


def read_all_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """Every committed version stacked, with its ``version`` column (an append-only log)."""
    done = [v for v, ok in _versions(spark, path) if ok]
    if not done:
        return None
    return spark.read.option("basePath", path).parquet(*[f"{path.rstrip('/')}/version={v}" for v in done])


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def _published(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """Number of the last published list of folders, and that list."""
    fs, lists, jvm = _fs(spark, f"{path.rstrip('/')}/_published")
    numbers = [int(s.getPath().getName()) for s in fs.listStatus(lists) if s.getPath().getName().isdigit()] if fs.exists(lists) else []
    if not numbers:
        return -1, []
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(lists, str(max(numbers))))
    try:
        return max(numbers), jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, number: int, folders: list[str]) -> None:
    """Make ``folders`` the table's contents by one rename."""
    fs, lists, jvm = _fs(spark, f"{path.rstrip('/')}/_published")
    draft, final = (jvm.org.apache.hadoop.fs.Path(lists, name) for name in (f".draft-{uuid.uuid4().hex}", str(number)))
    stream = fs.create(draft)
    stream.write(bytearray("\n".join(folders), "utf-8"))
    stream.close()
    if not fs.rename(draft, final):
        raise RuntimeError(f"could not publish {final.toString()}")


class ChangingTable:
    """A stored table that takes small changes: a batch writes its own rows and nothing else.

    Each batch becomes a new ``version=N`` folder, and counts once the list of
    current folders is published, in one step.  ``newest`` reduces all stored
    rows, which carry their ``version``, to the current ones; where it goes by
    positions that come with the rows, batches may arrive in any order and a
    replayed one changes nothing.

    After ``merge_after`` batches the current rows are written anew as one
    folder, ordered by ``cluster`` so that filters on it skip files.  Folders
    merged before are removed at the next merge, when readers are done with
    them, if this object wrote them.  One writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        newest: Callable[[DataFrame], DataFrame],
        cluster: str,
        merge_after: int = 20,
    ):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._newest, self._cluster, self._merge_after = newest, cluster, merge_after
        self._written: set[str] = set()
        self._merged: list[str] = []

    def apply(self, changes: DataFrame) -> DataFrame:
        """Add the rows of ``changes``, which have the table's columns, and return them as stored."""
        number, folders = _published(self.spark, self.path)
        added = self._write(changes)
        folders = [*folders, added]
        _publish(self.spark, self.path, number + 1, folders)
        if len(folders) > self._merge_after:
            rows = self.read().repartitionByRange(F.col(self._cluster)).sortWithinPartitions(self._cluster)
            _publish(self.spark, self.path, number + 2, [self._write(rows)])
            self._remove(self._merged)
            self._merged = folders
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{added}")

    def read(self, within: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The current rows.

        ``within`` narrows the stored rows down before the current ones are
        found; it may only go by key columns.
        """
        rows = self.rows()
        return self._newest(within(rows) if within else rows).select(*self._columns())

    def rows(self) -> DataFrame:
        """All stored rows with their ``version``, replaced ones too unless they were merged."""
        number, folders = _published(self.spark, self.path)
        if number < 0:
            raise FileNotFoundError(f"no published table at {self.path}")
        stored = self.spark.read.schema(f"{self.schema}, version int").option("basePath", self.path)
        return stored.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _write(self, rows: DataFrame) -> str:
        versions = _versions(self.spark, self.path)
        folder = f"version={versions[-1][0] + 1 if versions else 0}"
        rows.select(*self._columns()).write.parquet(f"{self.path}/{folder}")
        self._written.add(folder)
        return folder

    def _remove(self, folders: list[str]) -> None:
        for folder in self._written.intersection(folders):
            remove_dir(self.spark, f"{self.path}/{folder}")
            self._written.discard(folder)

"""Parquet I/O helpers and three table types that stay consistent when a write is retried or interrupted.

Writes are append-only, so a failed job cannot corrupt existing data.
"""

import logging
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.sources import files

_log = logging.getLogger(__name__)

# Maximum input size per micro-batch, so that progress through a large backlog is checkpointed regularly.
BYTES_PER_BATCH = 4 * 1024**3

# By default, the file stream source ignores files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"

_WRITE_OPTIONS = {
    # Most values are unique strings, so zstd without dictionary encoding gives smaller files and faster writes.
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    # Committed writes are detected by their _SUCCESS marker, which a cluster may have disabled.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    may_expire: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, oldest file first.

    A file deleted during its micro-batch fails the query, unless ``may_expire`` is set.
    """
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .options(
            maxBytesPerTrigger=bytes_per_batch,
            maxFileAge=_UNLIMITED_FILE_AGE,
            ignoreMissingFiles=may_expire,
        )
        .parquet(path)
    )


def append_parquet(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> None:
    """Append rows to a Parquet directory, partitioned by the given columns."""
    if partition_by:
        # Rebalance to avoid small files; AQE splits any partition that is too large for one task.
        df = df.hint("rebalance", *partition_by)
    start_time = time.monotonic()
    df.write.mode("append").options(**_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    _log.info("Wrote to %s in %.1f s", path, time.monotonic() - start_time)


def find_committed_write(spark: SparkSession, parent_dir: str, name: str) -> list[str]:
    """Return a list holding the directory that ``write_once`` committed for ``name``, if any.

    Falls back to the version 0.1 layout, which had no per-attempt subdirectories.
    """
    attempt_dirs = files.list_committed_dirs(spark, f"{parent_dir}/{name}/*")
    return attempt_dirs[:1] or files.list_committed_dirs(spark, f"{parent_dir}/{name}")


def write_once(df: DataFrame, parent_dir: str, name: str) -> str | None:
    """Write to ``<parent_dir>/<name>/<attempt>`` and return the path, or return None if already committed.

    Each attempt uses its own directory. In a shared one, Spark would also commit the completed
    tasks of an earlier attempt whose application was killed.
    """
    if find_committed_write(df.sparkSession, parent_dir, name):
        _log.info("Skipped %s, which %s already holds", name, parent_dir)
        return None
    attempt_dir = f"{parent_dir}/{name}/{uuid.uuid4().hex}"
    append_parquet(df, attempt_dir)
    return attempt_dir


def mark_replaced(spark: SparkSession, path: str, names: Iterable[str]) -> None:
    """Write a manifest of files or subdirectories under ``path`` that readers should skip."""
    files.write_lines(spark, f"{path}/_replaced/{uuid.uuid4().hex}", names)


def read_replaced_names(spark: SparkSession, path: str) -> set[str]:
    """Return all names that ``mark_replaced`` has recorded for a directory."""
    manifests = files.glob_paths(spark, f"{path}/_replaced/*")
    return {
        name for manifest in manifests for name in files.read_lines(spark, manifest)
    }


def source_file_name() -> Column:
    """Return a column with each row's source file, as ``<parent directory>/<file name>``."""
    return F.substring_index("_metadata.file_path", "/", -2)


def exclude_replaced_files(df: DataFrame, path: str) -> DataFrame:
    """Exclude files marked as replaced from a batch or streaming read of the subdirectories of ``path``."""
    replaced_names = read_replaced_names(df.sparkSession, path)
    return (
        df.where(~source_file_name().isin(sorted(replaced_names)))
        if replaced_names
        else df
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """An append-only table that applies ``merge`` to its rows at read time.

    ``merge`` must return the same result regardless of duplicate rows. Writes are then
    idempotent, and their cost depends only on the rows appended. Use one writer at a time.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()

    def append(self, df: DataFrame) -> None:
        """Append rows, resolving columns by name."""
        append_parquet(
            df.to(StructType.fromDDL(self.schema)), self.path, self.partition_by
        )

    def appended(self) -> DataFrame:
        """Return all rows appended so far, unmerged. Later writes do not affect the returned DataFrame."""
        files.make_dirs(self.spark, self.path)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def appended_in(self, partition_dirs: Iterable[str]) -> DataFrame:
        """The rows appended to some subfolders, such as ``day=2025-03-08``. No others are listed."""
        existing_paths = files.glob_paths(self.spark, f"{self.path}/*")
        requested_dirs = set(partition_dirs)
        paths = [
            path for path in existing_paths if path.rpartition("/")[2] in requested_dirs
        ]
        reader = self.spark.read.schema(self.schema)
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def read(self) -> DataFrame:
        """Return the current merged state of the table."""
        return self.merge(self.appended())


@dataclass(frozen=True)
class MicroBatchTable:
    """A table without a key that uses one directory per micro-batch to make writes idempotent."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Write a micro-batch, unless an earlier attempt already committed it."""
        write_once(df, self.path, batch_name)

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        batch_names = files.names(self.spark, f"{self.path}/*")
        committed_dirs = [
            path
            for name in batch_names
            for path in find_committed_write(self.spark, self.path, name)
        ]
        return self.spark.read.schema(self.schema).parquet(*committed_dirs)


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully replaced on each run.

    Each run writes a new versioned directory, and readers use the latest committed version.
    """

    spark: SparkSession
    path: str

    def replace(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write a new snapshot and return a DataFrame that reads from it."""
        committed_dirs = self._folders()
        version = int(committed_dirs[-1].rsplit("-", 2)[1]) + 1 if committed_dirs else 1
        snapshot_dir = f"{self.path}/snapshot-{version:08d}-{uuid.uuid4().hex}"
        append_parquet(df, snapshot_dir, partition_by)
        return self.spark.read.schema(df.schema).parquet(snapshot_dir)

    def read(self) -> DataFrame:
        """Return the latest committed snapshot."""
        committed_dirs = self._folders()
        if not committed_dirs:
            raise FileNotFoundError(f"No completed snapshot in {self.path}")
        return self.spark.read.parquet(committed_dirs[-1])

    def _folders(self) -> list[str]:
        return files.list_committed_dirs(self.spark, f"{self.path}/snapshot-*")

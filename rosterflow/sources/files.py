"""Filesystem operations that the DataFrame API lacks, for any Hadoop-compatible filesystem."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by a catalog."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


class ScratchDirectory:
    """A uniquely named temporary subdirectory. Only this subdirectory is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir}/rosterflow-{uuid.uuid4().hex}"
        make_dirs(spark, self.path)
        self._store, self._location = _get_fs_and_path(spark, self.path)
        self._store.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a small text file. Fails if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write("".join(f"{line}\n" for line in lines).encode())


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Return the lines of a small text file, ignoring an unterminated last line."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return [line.decode() for line in file.readAllBytes().split(b"\n")[:-1]]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of each path that matches a glob."""
    return [path.rpartition("/")[2] for path in glob_paths(spark, pattern)]


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted directories that match a glob and contain a ``_SUCCESS`` marker."""
    return [
        marker.rpartition("/")[0] for marker in glob_paths(spark, f"{pattern}/_SUCCESS")
    ]

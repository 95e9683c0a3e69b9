"""The users table, keyed by id and backed by either Parquet (registered in the Spark catalog) or Cassandra."""

import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.skew import join_small, exclude_keys
from rosterflow.schemas import (
    DEFAULT_NAMESPACE,
    DEFAULT_TABLE,
    STORED_FIELDS,
    quoted,
    string_columns_ddl,
)
from rosterflow.sources import files
from rosterflow.sources.folders import (
    find_committed_write,
    source_file_name,
    mark_replaced,
    read_replaced_names,
    write_once,
)

KEY = "id"

# Metadata columns stored with the profile: the row version and its source message, if any.
BOOKKEEPING = {
    "written_at": "TIMESTAMP",
    "write_id": "BIGINT",
    "msg_partition": "INT",
    "msg_offset": "BIGINT",
}

# Spark also applies the rank = 1 filter before the shuffle, so a hot key shuffles only one row per task.
_RANK = f"row_number() OVER (PARTITION BY {KEY} ORDER BY written_at DESC, write_id DESC) AS _rank"

_CASSANDRA_HOSTS = "spark.cassandra.connection.host"


class UsersTable(Protocol):
    """A table with one row per id, using row-level last-write-wins on written_at."""

    def create(self) -> None:
        """Create the namespace and table if they do not exist, preserving existing rows."""

    def add_column(self, name: str) -> None:
        """Add a string column if it does not exist. It is null in existing rows."""

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Upsert rows, resolving columns by name: missing columns become null and unknown ones are ignored.

        If the written_at column is missing, it defaults to the current timestamp. ``batch``
        identifies the micro-batch so that the table can detect a replay.
        """

    def read(self) -> DataFrame:
        """Return the latest row for each id."""

    def count(self) -> int:
        """Return the number of distinct ids."""


def _with_written_at(df: DataFrame) -> DataFrame:
    if "written_at" in df.columns:
        return df
    return df.withColumn("written_at", F.current_timestamp())


def _resolve_columns_by_name(
    df: DataFrame, column_types: Mapping[str, str]
) -> list[str]:
    """Build a SQL cast expression for each target column. A null key fails the write."""
    exprs = {name: quoted(name) for name in df.columns}
    exprs[KEY] = f"coalesce({KEY}, raise_error('A user needs an id'))"
    return [
        f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {quoted(name)}"
        for name, dtype in column_types.items()
    ]


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.selectExpr("*", _RANK).where("_rank = 1").drop("_rank")


def _columns_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


def _partition_clause(write: str) -> str:
    return f"PARTITION (_write = {_string_literal(write)})"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class ParquetUsersTable:
    """A merge-on-read Parquet table, registered in the catalog as ``<table>_versions`` with a view ``<table>``.

    Each write goes to its own directory, so it needs no shuffle and loads can run concurrently.
    A write is visible only once committed. Readers select the latest version of each id, breaking
    ties on written_at by highest write_id, nulls last. ``location`` is the namespace directory.

    ``read`` and ``count`` always see the latest writes. SQL queries see writes made through their
    own catalog; ``create`` registers the rest. If the table is ``replaceable``, another table may
    take over its catalog name, leaving its files intact.
    """

    spark: SparkSession
    location: str
    namespace: str = DEFAULT_NAMESPACE
    table: str = DEFAULT_TABLE
    replaceable: bool = False

    @property
    def name(self) -> str:
        """The qualified name of the view of current rows."""
        return f"{quoted(self.namespace)}.{quoted(self.table)}"

    @property
    def _versions(self) -> str:
        return f"{quoted(self.namespace)}.{quoted(self.table + '_versions')}"

    @cached_property
    def _folder(self) -> str:
        return files.qualify_path(self.spark, f"{self.location}/{self.table}")

    def create(self) -> None:
        registered = self._registration()
        if registered.get("folder") != self._folder:
            self._register(registered)
        self._show_current_writes()

    def add_column(self, name: str) -> None:
        if name.lower() not in map(str.lower, self._types()):
            files.make_dirs(
                self.spark, f"{self._folder}/_added_columns/{quote(name, safe='')}"
            )
        self._register(self._registration())
        self._show_current_writes()

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        df = _with_written_at(df)
        write_name = batch or uuid.uuid4().hex
        path = write_once(
            df.selectExpr(*_resolve_columns_by_name(df, self._types())),
            self._folder,
            write_name,
        )
        if path and self._registration().get("folder") == self._folder:
            self._show({write_name: path})

    def read(self) -> DataFrame:
        return _get_latest_versions(self.versions())

    def versions(self) -> DataFrame:
        """Return all stored row versions: the output of the last compaction and every row written since."""
        return self._rows_in(self._writes().values())

    def count(self) -> int:
        return self.ids().count()

    def ids(self) -> DataFrame:
        """Return the distinct ids, scanning only the key column without ranking versions."""
        return self.versions().select(KEY).distinct()

    def compact(self) -> list[str]:
        """Compact all committed writes into one with only the latest row per id. Safe with concurrent writers.

        Returns the replaced directories. Later reads skip them, so their owner may delete them.
        """
        writes = self._writes()
        self._replace(
            writes, _get_latest_versions(self._rows_in(writes.values())), "compacted"
        )
        return [f"{self._folder}/{name}" for name in writes]

    def remove(self, ids: DataFrame) -> None:
        """Remove the given ids by replacing the affected writes with a single write of their remaining rows."""
        writes = self._writes()
        id_sources = self._rows_in(writes.values()).select(
            KEY, F.substring_index(source_file_name(), "/", 1).alias("origin")
        )
        matched_dirs = {
            row.origin
            for row in join_small(id_sources, ids, [KEY], "left_semi")
            .drop(KEY)
            .distinct()
            .collect()
        }
        if affected_writes := {
            name: path
            for name, path in writes.items()
            if path.rpartition("/")[2] in matched_dirs
        }:
            self._replace(
                affected_writes,
                exclude_keys(self._rows_in(affected_writes.values()), ids, [KEY]),
                "remainder",
            )

    def replaced_paths(self) -> list[str]:
        """List the replaced directories that their owner has not yet deleted."""
        names = read_replaced_names(self.spark, self._folder) & self._write_names()
        return [f"{self._folder}/{name}" for name in sorted(names)]

    def _replace(self, writes: Iterable[str], df: DataFrame, prefix: str) -> None:
        write_once(df, self._folder, f"{prefix}-{uuid.uuid4().hex}")
        # Until the old writes are marked as replaced, rows appear twice. This is harmless because reads deduplicate.
        mark_replaced(self.spark, self._folder, writes)
        self.create()

    def _write_names(self) -> set[str]:
        return set(files.names(self.spark, f"{self._folder}/[^_]*"))

    def _writes(self) -> dict[str, str]:
        """Map the name of each active (committed and not replaced) write to its directory."""
        # Read the markers before listing writes, so a concurrent compaction cannot hide both its input and its output.
        replaced_names = read_replaced_names(self.spark, self._folder)
        return {
            name: path
            for name in sorted(self._write_names() - replaced_names)
            for path in find_committed_write(self.spark, self._folder, name)
        }

    def _rows_in(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(_columns_ddl(self._types())).parquet(*paths)

    def _types(self) -> dict[str, str]:
        """Map column names to types. Added columns are recorded in the table directory, so all sessions see them."""
        added_columns = map(
            unquote, files.names(self.spark, f"{self._folder}/_added_columns/*")
        )
        return (
            dict.fromkeys([KEY, *STORED_FIELDS, *added_columns], "STRING") | BOOKKEEPING
        )

    def _registration(self) -> dict[str, str]:
        """Return the properties of the catalog table with this name, or an empty dict if there is none."""
        if not self.spark.catalog.tableExists(self._versions):
            return {}
        return {"folder": ""} | dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._versions}").collect()
        )

    def _register(self, registered: Mapping[str, str]) -> None:
        """Recreate the table and view. The table is external, so dropping it deletes no files."""
        is_name_available = not registered and not self.spark.catalog.tableExists(
            self.name
        )
        if not (
            is_name_available
            or registered.get("folder") == self._folder
            or registered.get("replaceable") == "True"
        ):
            raise ValueError(
                f"{self.name} is already in the catalog, but not for {self._folder}"
            )
        files.make_dirs(self.spark, self._folder)
        column_types = self._types()
        path_literal = _string_literal(self._folder)
        for statement in (
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)}"
            f" LOCATION {_string_literal(files.qualify_path(self.spark, self.location))}",
            f"DROP TABLE IF EXISTS {self._versions}",
            f"CREATE TABLE IF NOT EXISTS {self._versions} ({_columns_ddl(column_types)}, _write STRING)"
            f" USING parquet PARTITIONED BY (_write) LOCATION {path_literal}"
            f" TBLPROPERTIES (folder {path_literal}, replaceable '{self.replaceable}')",
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT {', '.join(map(quoted, column_types))}"
            f" FROM (SELECT *, {_RANK} FROM {self._versions}) WHERE _rank = 1",
        ):
            self.spark.sql(statement)

    def _show_current_writes(self) -> None:
        """Sync the catalog table so that it has one partition per active write."""
        partitions = {
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self._versions}").collect()
        }
        writes = self._writes()
        self._show(
            {name: path for name, path in writes.items() if name not in partitions}
        )
        if stale_partitions := partitions - writes.keys():
            self.spark.sql(
                f"ALTER TABLE {self._versions} DROP IF EXISTS {', '.join(map(_partition_clause, stale_partitions))}"
            )

    def _show(self, writes: Mapping[str, str]) -> None:
        if writes:
            partition_specs = " ".join(
                f"{_partition_clause(name)} LOCATION {_string_literal(path)}"
                for name, path in writes.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self._versions} ADD IF NOT EXISTS {partition_specs}"
            )


@dataclass(frozen=True)
class CassandraUsersTable:
    """The users table in Cassandra, keyed by UUID. Requires the Spark Cassandra connector on the classpath.

    Cassandra upserts natively. written_at is used as the write timestamp, so a late write cannot
    overwrite a newer one. Ties within a batch are broken by write_id before writing; across
    batches, Cassandra resolves them per column.
    """

    spark: SparkSession
    hosts: str
    namespace: str = DEFAULT_NAMESPACE
    table: str = DEFAULT_TABLE
    replicas: int = 1
    catalog: str = "cassandra"

    @property
    def name(self) -> str:
        """The fully qualified table name for use in Spark SQL."""
        return ".".join(map(quoted, (self.catalog, self.namespace, self.table)))

    def create_statements(self) -> list[str]:
        """Return the DDL for the keyspace and table. Uses CQL because Spark SQL has no UUID type for the key."""
        keyspace, table = (
            '"' + name.replace('"', '""') + '"' for name in (self.namespace, self.table)
        )
        columns = ", ".join(
            [f"{KEY} uuid PRIMARY KEY", *(f"{name} text" for name in STORED_FIELDS)]
        )
        return [
            f"CREATE KEYSPACE IF NOT EXISTS {keyspace}"
            f" WITH replication = {{'class': 'SimpleStrategy', 'replication_factor': {self.replicas:d}}}",
            f"CREATE TABLE IF NOT EXISTS {keyspace}.{table} ({columns})",
        ]

    def create(self) -> None:
        with closing(self._open_session()) as session:
            for statement in self.create_statements():
                session.execute(statement)

    def add_column(self, name: str) -> None:
        if name not in self.read().columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({string_columns_ddl([name])})"
            )

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        df = _with_written_at(df)
        column_types = dict(self.read().dtypes)
        versions = df.selectExpr(
            *_resolve_columns_by_name(df, column_types | BOOKKEEPING)
        )
        (
            (_get_latest_versions(versions) if "write_id" in df.columns else versions)
            .selectExpr(
                *map(quoted, column_types), "unix_micros(written_at) AS _write_time"
            )
            .write.format("org.apache.spark.sql.cassandra")
            .option(_CASSANDRA_HOSTS, self.hosts)
            .options(keyspace=self.namespace, table=self.table, writetime="_write_time")
            .mode("append")
            .save()
        )

    def read(self) -> DataFrame:
        conf_key = f"spark.sql.catalog.{self.catalog}"
        self.spark.conf.set(
            conf_key, "com.datastax.spark.connector.datasource.CassandraCatalog"
        )
        self.spark.conf.set(f"{conf_key}.{_CASSANDRA_HOSTS}", self.hosts)
        return self.spark.table(self.name)

    def count(self) -> int:
        return self.read().count()

    def _open_session(self):
        conf = self.spark.sparkContext._jsc.getConf().set(_CASSANDRA_HOSTS, self.hosts)
        return (
            self.spark._jvm.com.datastax.spark.connector.cql.CassandraConnector.apply(
                conf
            ).openSession()
        )

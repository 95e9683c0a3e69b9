"""The output directory for a plan's topics, tables and streaming checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.schemas import DEFAULT_NAMESPACE, DEFAULT_TABLE, DEFAULT_TOPIC
from rosterflow.scratch import create_scratch_dir
from rosterflow.sources.folders import SnapshotTable
from rosterflow.sources.topics import ParquetTopic
from rosterflow.sources.users import ParquetUsersTable
from rosterflow.streaming.runner import StreamRun


class Workspace:
    """Factory for plan outputs under ``out_dir``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self._spark = spark
        self._root = out_dir or create_scratch_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self._root}/{name}"

    def run(self, job_name: str) -> StreamRun:
        """Return a streaming run that processes all available input and then stops."""
        return StreamRun(self.path(f"progress/{job_name}"))

    def snapshots(self, name: str) -> SnapshotTable:
        """Return the named snapshot table, which each run fully replaces."""
        return SnapshotTable(self._spark, self.path(name))

    def topic(self, name: str = DEFAULT_TOPIC) -> ParquetTopic:
        """Return the named topic, creating an empty one if it does not exist."""
        return ParquetTopic(self._spark, self.path("topics"), name).create()

    def users(
        self,
        existing_df: DataFrame | None = None,
        namespace: str = DEFAULT_NAMESPACE,
        table: str = DEFAULT_TABLE,
    ) -> ParquetUsersTable:
        """Return the users table, creating it if needed and upserting ``existing_df`` if given.

        The catalog entry is reassigned to the latest workspace that uses the table name.
        """
        users_table = ParquetUsersTable(
            self._spark, self.path(namespace), namespace, table, replaceable=True
        )
        users_table.create()
        if existing_df is not None:
            users_table.upsert(existing_df)
        return users_table

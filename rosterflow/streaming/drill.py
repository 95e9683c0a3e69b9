"""Recovery drill: inject a consumer failure between the write and the checkpoint commit, then restart."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from rosterflow.sources.topics import Topic
from rosterflow.sources.users import UsersTable
from rosterflow.streaming.consumer import consume
from rosterflow.streaming.runner import StreamRun


class _CrashingTable:
    """A users table wrapper that raises immediately after a successful upsert."""

    def __init__(self, table: UsersTable):
        self._table = table
        self.crashed = False

    def __getattr__(self, name: str):
        return getattr(self._table, name)

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        # Omit the batch name so the table cannot detect the replay and must deduplicate by id alone.
        self._table.upsert(df)
        self.crashed = True
        raise RuntimeError("Recovery drill: failing between write and commit")


def consume_with_crash_recovery(
    topic: Topic, table: UsersTable, run: StreamRun
) -> None:
    """Fail the consumer once after writing rows but before committing the checkpoint, then restart it."""
    crashing_table = _CrashingTable(table)
    try:
        consume(topic, crashing_table, run)
    except StreamingQueryException:
        if not crashing_table.crashed:
            raise
    consume(topic, table, run)

"""Idempotent batch writes to the users table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.ids import position_id
from rosterflow.operators.accounts import decode_account_messages, latest_per_account
from rosterflow.operators.messages import to_user_rows, decode_messages
from rosterflow.operators.writes import get_rejected_writes, get_valid_writes
from rosterflow.schemas import USER_WRITES_SCHEMA
from rosterflow.sources.folders import MergeOnReadTable, SnapshotTable
from rosterflow.sources.topics import Topic
from rosterflow.sources.users import UsersTable


def open_rejected_writes(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of rejected writes and their rejection reasons, deduplicated by write_id."""
    schema = f"{USER_WRITES_SCHEMA}, reason STRING"
    return MergeOnReadTable(
        spark, path, schema, lambda df: df.dropDuplicates(["write_id"])
    )


def apply_writes(
    writes: DataFrame,
    table: UsersTable,
    rejects_table: MergeOnReadTable,
    batch: str | None = None,
) -> None:
    """Upsert writes whose id is a UUID and append the rest to ``rejects_table``."""
    table.upsert(get_valid_writes(writes), batch)
    rejects_table.append(get_rejected_writes(writes))


def load_users(
    users: DataFrame, table: UsersTable, rejects_table: SnapshotTable
) -> DataFrame:
    """Create the table and bulk-load users whose id is a UUID. Save and return the rejected rows."""
    table.create()
    table.upsert(get_valid_writes(users))
    return rejects_table.replace(get_rejected_writes(users))


def backfill(
    topic: Topic,
    table: UsersTable,
    start: datetime,
    end: datetime,
    id_label: str | None = None,
) -> None:
    """Load messages from ``start`` (inclusive) to ``end`` (exclusive).

    Ids match those assigned by the streaming consumer, so the range can safely overlap other loads.
    """
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("Both ends of the range need a time zone")
    table.create()
    in_range = topic.read().where(
        (F.col("msg_time") >= start) & (F.col("msg_time") < end)
    )
    table.upsert(to_user_rows(decode_messages(in_range), position_id(id_label)))


def merge_by_username(deliveries: DataFrame, table: UsersTable) -> None:
    """Upsert the latest message per username, reusing the id of that username's latest row.

    New usernames are inserted. Rows at least as recent as the message are left unchanged.
    """
    newest_first = F.struct((-F.unix_micros("written_at")).alias("age"), "id")
    targets = (
        table.read()
        .groupBy("username")
        .agg(
            F.min(newest_first)["id"].alias("target_id"),
            F.max("written_at").alias("target_time"),
        )
    )
    changes = (
        latest_per_account(decode_account_messages(deliveries))
        .join(targets, "username", "left")
        .where("target_id IS NULL OR target_time < msg_time")
    )
    table.upsert(to_user_rows(changes, F.coalesce("target_id", position_id("merge"))))

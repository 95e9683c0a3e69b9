"""Secondary index from email to user id, for a users table that can only be queried by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import normalize_key
from rosterflow.operators.skew import narrowed_to
from rosterflow.operators.versions import get_latest_records
from rosterflow.scratch import materialize
from rosterflow.sources.folders import MergeOnReadTable

_ENTRY_SCHEMA = (
    "email_key STRING, id STRING, username STRING, "
    "written_at TIMESTAMP, write_id BIGINT, removed BOOLEAN"
)
_VERSION_COLUMNS = ("written_at", "write_id")


class EmailLookup:
    """Lookup table keyed by email_key and id. Each entry carries the version of its source user row.

    Updates write only changed entries. A user without an email keeps a hidden entry with a null
    key, so that a late-arriving stale write cannot restore a cleared email.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = MergeOnReadTable(
            spark, path, _ENTRY_SCHEMA, _get_active_entries
        )

    def build(self, users: DataFrame) -> None:
        """Populate the lookup from a users table that has one row per id."""
        self._append(_to_entries(users))

    def update(self, writes: DataFrame) -> None:
        """Insert, update and delete entries for valid writes. Idempotent and independent of write order."""
        incoming = get_latest_records(
            _to_entries(writes), ["id"], _VERSION_COLUMNS
        ).select("id", F.struct("*").alias("new"))
        affected = narrowed_to(self._entries.appended(), writes, "id")
        current = _get_active_entries(affected).select("id", F.struct("*").alias("old"))
        changes = materialize(
            incoming.join(current, "id", "left").where(
                "old IS NULL OR (new.written_at, new.write_id) > (old.written_at, old.write_id)"
            )
        )
        tombstones = changes.where(
            "old IS NOT NULL AND NOT (old.email_key <=> new.email_key)"
        ).selectExpr(
            "old.email_key",
            "id",
            "old.username",
            "new.written_at",
            "new.write_id",
            "true AS removed",
        )
        self._append(changes.select("new.*").unionByName(tombstones))

    def read(self) -> DataFrame:
        """Return email_key, id and username. Filters on email_key are pushed down to the file scan."""
        return (
            self._entries.read()
            .where(F.isnotnull("email_key"))
            .select("email_key", "id", "username")
        )

    def _append(self, entries: DataFrame) -> None:
        self._entries.append(entries.sortWithinPartitions("email_key"))


def _to_entries(df: DataFrame) -> DataFrame:
    write_id = (
        F.col("write_id") if "write_id" in df.columns else F.lit(None).cast("bigint")
    )
    return df.select(
        normalize_key("email").alias("email_key"),
        "id",
        "username",
        "written_at",
        write_id.alias("write_id"),
        F.lit(False).alias("removed"),
    )


def _get_active_entries(entries: DataFrame) -> DataFrame:
    return get_latest_records(entries, ["email_key", "id"], _VERSION_COLUMNS).where(
        "NOT removed"
    )

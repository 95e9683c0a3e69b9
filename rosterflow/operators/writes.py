"""Validation and change tracking for full-row writes to the users table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.ids import is_uuid
from rosterflow.functions.text import matching_condition_names
from rosterflow.operators.sequences import (
    Sequences,
    lead_value,
    max_before,
    lag_value,
    sum_before,
)
from rosterflow.operators.skew import narrowed_to
from rosterflow.schemas import STORED_FIELDS


def get_valid_writes(writes_df: DataFrame) -> DataFrame:
    """Return the writes whose id is a valid UUID, with the id lowercased."""
    return writes_df.where(is_uuid("id")).withColumn(
        "id", F.translate("id", "ABCDEF", "abcdef")
    )


def get_rejected_writes(writes_df: DataFrame) -> DataFrame:
    """Return the writes whose id is not a valid UUID, with the reason missing_id or malformed_id."""
    reason = F.when(F.col("id") != "", "malformed_id").otherwise("missing_id")
    return writes_df.where(~is_uuid("id")).withColumn("reason", reason)


def build_change_feed(stored_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Classify each distinct write as rejected, stale, insert, unchanged or update.

    Updates include the names of the changed fields and the number of fields set to null.
    """
    changed_fields = matching_condition_names(
        {name: f"NOT (old.{name} <=> new.{name})" for name in STORED_FIELDS}
    )
    cleared_count = " + ".join(
        f"int(old.{name} IS NOT NULL AND new.{name} IS NULL)" for name in STORED_FIELDS
    )
    action = (
        F.when(_is_stale("entry"), "stale")
        .when(F.isnull("old"), "insert")
        .when(F.expr("old = new"), "unchanged")
        .otherwise("update")
    )
    is_update = F.col("action") == "update"
    classified_df = (
        _build_timelines(
            narrowed_to(stored_df, get_valid_writes(writes_df), "id"), writes_df
        )
        .rows.where("is_write AND NOT (write_id <=> before.write_id)")
        .withColumns({"old": _previous_profile(), "new": F.col("entry.profile")})
        .withColumn("action", action)
        .select(
            "write_id",
            "id",
            "action",
            F.when(is_update, changed_fields).alias("changed_fields"),
            F.when(is_update, F.expr(cleared_count)).otherwise(0).alias("cleared"),
        )
    )
    rejected_df = get_rejected_writes(writes_df).selectExpr(
        "write_id", "'rejected' AS action", "0 AS cleared"
    )
    return classified_df.unionByName(rejected_df.distinct(), allowMissingColumns=True)


def build_user_history(stored_df: DataFrame, writes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every version of each user, numbered from 1, with its validity period."""
    is_new_version = ~_is_stale("entry") & ~_previous_profile().eqNullSafe(
        F.col("entry.profile")
    )
    return (
        _build_timelines(stored_df, writes_df)
        .where(is_new_version)
        .annotate(earlier=sum_before(F.lit(1)), valid_to=lead_value("written_at"))
        .rows.selectExpr(
            "id",
            "int(earlier + 1) AS version",
            "entry.profile.*",
            "written_at AS valid_from",
            "valid_to",
        )
    )


def _build_timelines(stored_df: DataFrame, writes_df: DataFrame) -> Sequences:
    """Build a sequence per id: the stored row, then its writes in version order. Retries follow the original.

    Each row has its own ``entry``, the previous entry in ``before`` and the id's stored entry in ``stored``.
    """
    entry = F.struct(
        "written_at", "write_id", F.struct(*STORED_FIELDS).alias("profile")
    ).alias("entry")
    baseline_df = stored_df.select("id", *STORED_FIELDS, "written_at")
    entries_df = baseline_df.unionByName(
        get_valid_writes(writes_df), allowMissingColumns=True
    ).select(
        "id", F.isnotnull("write_id").alias("is_write"), "written_at", "write_id", entry
    )
    return Sequences.of(
        entries_df, ["id"], ["is_write", "written_at", "write_id"]
    ).annotate(
        before=lag_value("entry"),
        stored=max_before(F.when(~F.col("is_write"), F.col("entry"))),
    )


def _is_stale(entry_col: str) -> Column:
    """Check whether an entry is older than the stored row and therefore never applied."""
    return F.expr(f"coalesce({entry_col}.written_at < stored.written_at, false)")


def _previous_profile() -> Column:
    """Return the profile that was current just before an entry, or null if there was none."""
    return F.when(_is_stale("before"), F.col("stored.profile")).otherwise(
        F.col("before.profile")
    )

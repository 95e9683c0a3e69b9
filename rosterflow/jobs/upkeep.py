"""Maintenance jobs that describe, copy, reconcile, deduplicate and export the users table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.profiles import is_blank_profile
from rosterflow.functions.times import utc_date
from rosterflow.operators.identities import consolidate_profiles, resolve_identities
from rosterflow.operators.messages import decode_messages, deduplicate_messages
from rosterflow.operators.quality import with_timestamps
from rosterflow.schemas import STORED_FIELDS
from rosterflow.scratch import materialize
from rosterflow.sources.folders import SnapshotTable
from rosterflow.sources.users import BOOKKEEPING, KEY, UsersTable


def describe_table(table: UsersTable) -> DataFrame:
    """Return the table's current schema and per-column non-null counts, excluding metadata columns."""
    df = table.read()
    columns = [(name, dtype) for name, dtype in df.dtypes if name not in BOOKKEEPING]
    descriptions = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(dtype).alias("data_type"),
            F.lit(name == KEY).alias("is_key"),
            F.count(name).alias("non_null_rows"),
        )
        for ordinal, (name, dtype) in enumerate(columns, start=1)
    )
    return df.agg(F.array(*descriptions).alias("columns")).select(F.inline("columns"))


def copy_current_rows(source: UsersTable, target: UsersTable) -> None:
    """Copy current rows and their version metadata to ``target``, omitting superseded versions."""
    df = source.read()
    target.create()
    for name in df.columns:
        if name not in (KEY, *STORED_FIELDS, *BOOKKEEPING):
            target.add_column(name)
    target.upsert(df)


def reconcile(
    deliveries: DataFrame, users: DataFrame, diff_table: SnapshotTable
) -> DataFrame:
    """Compare the topic and table by content, and write the profiles whose counts differ.

    Returns the number of profiles, messages and stored rows per status.
    """
    decoded = decode_messages(deduplicate_messages(deliveries, "msg_value"))
    combined = decoded.selectExpr(*STORED_FIELDS, "true AS on_topic").unionByName(
        users.selectExpr(*STORED_FIELDS, "false AS on_topic")
    )
    status = F.expr("""CASE WHEN stored_rows = 0 THEN 'topic_only'
                WHEN messages = 0 THEN 'table_only'
                WHEN messages > stored_rows THEN 'more_on_topic'
                WHEN messages < stored_rows THEN 'more_in_table'
                ELSE 'equal' END""")
    profiles = materialize(
        combined.groupBy(*STORED_FIELDS)
        .agg(
            F.expr("count_if(on_topic) AS messages"),
            F.expr("count_if(NOT on_topic) AS stored_rows"),
        )
        .withColumn("status", status)
    )
    diff_table.replace(profiles.where("status != 'equal'"))
    return profiles.groupBy("status").agg(
        F.count("*").alias("profiles"),
        F.sum("messages").alias("messages"),
        F.sum("stored_rows").alias("stored_rows"),
    )


def purge_duplicates(
    users: DataFrame, cleaned_table: SnapshotTable, audit_table: SnapshotTable
) -> DataFrame:
    """Write the earliest row of each non-blank profile, and record each removed id with its reason.

    Returns the cleaned table, where ``copies_removed`` is the number of duplicates dropped per row.
    """
    deduplicated = cleaned_table.replace(
        users.where(~is_blank_profile())
        .groupBy(*STORED_FIELDS)
        .agg(
            F.min(F.struct("written_at", "id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .selectExpr(
            "first.id",
            *STORED_FIELDS,
            "first.written_at",
            "copies - 1 AS copies_removed"
        )
    )
    reason = F.when(is_blank_profile(), "blank").otherwise("copy")
    audit_table.replace(
        users.select("id", reason.alias("reason")).join(deduplicated, "id", "left_anti")
    )
    return deduplicated


def export_users(users: DataFrame, export_table: SnapshotTable) -> DataFrame:
    """Write users with parsed timestamps, partitioned by registered_year, and return the exported rows."""
    typed = with_timestamps(users.select(KEY, *STORED_FIELDS))
    typed = typed.withColumn("registered_year", F.year(utc_date("registered_at")))
    return export_table.replace(typed, partition_by=("registered_year",))


def merge_people(
    users: DataFrame, profiles_table: SnapshotTable, mapping_table: SnapshotTable
) -> DataFrame:
    """Write the id-to-identity mapping and one consolidated profile per identity, and return the profiles."""
    return profiles_table.replace(
        consolidate_profiles(users, mapping_table.replace(resolve_identities(users)))
    )

"""Plans that create, update and maintain the users table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.jobs import load, upkeep
from rosterflow.jobs.email_lookup import EmailLookup
from rosterflow.operators import writes
from rosterflow.plans.workspace import Workspace
from rosterflow.schemas import DEFAULT_NAMESPACE, DEFAULT_TABLE, STORED_FIELDS
from rosterflow.sources.feed import Feed


def ensure_users_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    table: str = DEFAULT_TABLE,
) -> DataFrame:
    """Create and load the table, repeat the create to show it is idempotent, and describe the table."""
    users_table = Workspace(spark, out_dir).users(
        Feed(spark, data_dir).stored_users(), namespace, table
    )
    users_table.create()
    return upkeep.describe_table(users_table)


def upsert_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the pending writes into the stored users and return the resulting table."""
    feed = Feed(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    users_table = workspace.users(feed.stored_users())
    load.apply_writes(
        feed.user_writes(),
        users_table,
        load.open_rejected_writes(spark, workspace.path("refusals")),
    )
    return users_table.read().select("id", *STORED_FIELDS, "written_at")


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for the pending writes, including how many values each sets to null."""
    feed = Feed(spark, data_dir)
    return writes.build_change_feed(feed.stored_users(), feed.user_writes())


def user_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each user with its validity interval (SCD Type 2)."""
    feed = Feed(spark, data_dir)
    history_table = Workspace(spark, out_dir).snapshots("user_history")
    return history_table.replace(
        writes.build_user_history(feed.stored_users(), feed.user_writes())
    )


def users_by_email(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the email lookup from the stored users, apply the valid writes, and return it."""
    feed = Feed(spark, data_dir)
    lookup = EmailLookup(spark, Workspace(spark, out_dir).path("users_by_email"))
    lookup.build(feed.stored_users())
    lookup.update(writes.get_valid_writes(feed.user_writes()))
    return lookup.read()


def merge_topic_by_username(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the topic into the stored users on username, and return each row with its merge action."""
    feed = Feed(spark, data_dir)
    users_table = Workspace(spark, out_dir).users(feed.stored_users())
    load.merge_by_username(feed.topic().read(), users_table)
    action = (
        F.when(F.isnull("stored_id"), "inserted")
        .when(F.isnotnull("msg_offset"), "updated")
        .otherwise("kept")
    )
    return (
        users_table.read()
        .join(feed.stored_users().selectExpr("id", "id AS stored_id"), "id", "left")
        .select("id", "stored_id", action.alias("action"), *STORED_FIELDS, "written_at")
    )


def reconcile_topic_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the topic with the stored users by content, write the differences, and return a summary."""
    feed = Feed(spark, data_dir)
    diff_table = Workspace(spark, out_dir).snapshots("differences")
    return upkeep.reconcile(feed.topic().read(), feed.stored_users(), diff_table)


def purge_replayed_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the users without duplicate or blank rows, recording the removed ids."""
    users_df = Feed(spark, data_dir).stored_users()
    workspace = Workspace(spark, out_dir)
    return upkeep.purge_duplicates(
        users_df,
        workspace.snapshots("cleaned_users"),
        workspace.snapshots("removed_ids"),
    )


def export_typed_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export and return the users with parsed timestamps, partitioned by registration year."""
    export_table = Workspace(spark, out_dir).snapshots("typed_users")
    return upkeep.export_users(Feed(spark, data_dir).stored_users(), export_table)

"""Plans that need a Kafka cluster or a Cassandra database, and their file-based dry runs."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.jobs.load import load_users
from rosterflow.jobs.publish import open_quarantine
from rosterflow.plans.workspace import Workspace
from rosterflow.schemas import (
    DEFAULT_NAMESPACE,
    DEFAULT_TABLE,
    DEFAULT_TOPIC,
    STORED_FIELDS,
)
from rosterflow.sources.feed import Feed
from rosterflow.sources.topics import KafkaTopic, Topic
from rosterflow.sources.users import CassandraUsersTable, UsersTable
from rosterflow.streaming.producer import produce_and_consume


def ingest_live_topic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    brokers: str,
    cassandra: str,
    topic: str = DEFAULT_TOPIC,
    namespace: str = DEFAULT_NAMESPACE,
    table: str = DEFAULT_TABLE,
) -> DataFrame:
    """Send the feed's messages and responses through Kafka into Cassandra, and return the table."""
    kafka_topic = KafkaTopic(spark, brokers, topic)
    users_table = CassandraUsersTable(spark, cassandra, namespace, table)
    return _ingest(
        Feed(spark, data_dir), Workspace(spark, out_dir), kafka_topic, users_table
    )


def ingest_live_topic_dry_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``ingest_live_topic`` with directories in place of the broker and the database."""
    workspace = Workspace(spark, out_dir)
    return _ingest(
        Feed(spark, data_dir), workspace, workspace.topic(), workspace.users()
    )


def load_external_users_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cassandra: str,
    namespace: str = DEFAULT_NAMESPACE,
    table: str = DEFAULT_TABLE,
) -> DataFrame:
    """Create the Cassandra table with its UUID key, load the stored users, and return each user's outcome."""
    return _load(
        Feed(spark, data_dir),
        Workspace(spark, out_dir),
        CassandraUsersTable(spark, cassandra, namespace, table),
    )


def load_external_users_table_dry_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run ``load_external_users_table`` with a directory in place of the database."""
    workspace = Workspace(spark, out_dir)
    return _load(Feed(spark, data_dir), workspace, workspace.users())


def _ingest(
    feed: Feed, workspace: Workspace, topic: Topic, users_table: UsersTable
) -> DataFrame:
    workspace.run("mirror").each_batch(
        feed.topic().stream(), lambda batch_df, _: topic.publish(batch_df)
    )
    quarantine = open_quarantine(feed.spark, workspace.path("quarantine"))
    produce_and_consume(
        feed.response_stream(),
        topic,
        quarantine,
        users_table,
        workspace.path("progress"),
    )
    return users_table.read().select("id", *STORED_FIELDS)


def _load(feed: Feed, workspace: Workspace, users_table: UsersTable) -> DataFrame:
    rejected_df = load_users(
        feed.stored_users(), users_table, workspace.snapshots("refused_users")
    )
    loaded_df = users_table.read().selectExpr(
        "id", "'loaded' AS outcome", *STORED_FIELDS
    )
    return loaded_df.union(rejected_df.select("id", "reason", *STORED_FIELDS))

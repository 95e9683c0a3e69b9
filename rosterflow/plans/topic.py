"""Plans that report on the topics and their consumers."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators import consumers, layouts, offsets, traffic
from rosterflow.plans.workspace import Workspace
from rosterflow.sources.feed import Feed
from rosterflow.sources.folders import MergeOnReadTable


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume, offset range, time range and share of messages for each topic partition."""
    return offsets.partition_stats(Feed(spark, data_dir).messages())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges that a consumer skips when it tolerates data loss.

    A feed's offsets are broker-assigned, so no partition is treated as sparse.
    """
    return offsets.offset_gaps(Feed(spark, data_dir).messages(), sparse=())


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages more than ten minutes behind the latest preceding timestamp in their partition."""
    return offsets.late_messages(Feed(spark, data_dir).topic().read()).drop("topic")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag per consumer and partition, and how many offsets expired before being read."""
    feed = Feed(spark, data_dir)
    return consumers.consumer_lag(feed.messages(), feed.consumer_reads())


def consumer_read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each consumer never read, read once and read more than once."""
    feed = Feed(spark, data_dir)
    return consumers.audit_reads(feed.messages(), feed.consumer_reads())


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from message timestamp to commit, per consumer and day."""
    feed = Feed(spark, data_dir)
    return consumers.ingest_latency(feed.topic().read(), feed.consumer_reads())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON keys and types observed on the topic, with first-seen and last-seen times."""
    return layouts.summarize_message_keys(Feed(spark, data_dir).topic().read())


def approx_distinct_usernames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one username sketch per day, and estimate daily, trailing-week and cumulative distinct counts.

    Sketches from earlier runs in ``out_dir`` are included even after their messages have expired.
    """
    path = Workspace(spark, out_dir).path("username_sketches")
    sketch_table = MergeOnReadTable(
        spark, path, traffic.DAILY_SKETCHES_SCHEMA, traffic.merge_sketches
    )
    sketch_table.append(
        traffic.build_daily_username_sketches(Feed(spark, data_dir).topic().read())
    )
    return traffic.estimate_distinct_usernames(sketch_table.read())


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the message size distribution per topic and day."""
    return traffic.summarize_message_sizes(Feed(spark, data_dir).messages())


def frequent_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: usernames with at least 0.2% of the deliveries that have a username."""
    return traffic.find_frequent_usernames(Feed(spark, data_dir).topic().read())

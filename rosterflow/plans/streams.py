"""Streaming plans that run alongside the consumer. Each processes all available input and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.messages import message_text
from rosterflow.plans.workspace import Workspace
from rosterflow.sources.feed import Feed
from rosterflow.streaming import accounts, archive, monitors, resends
from rosterflow.streaming.confirmations import DeliveryConfirmations


def stream_archive_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the topic's raw messages, partitioned by date."""
    workspace = Workspace(spark, out_dir)
    archive_table = archive.open_archive(spark, workspace.path("archive"))
    archive.archive_topic(
        Feed(spark, data_dir).topic(), archive_table, workspace.run("archive")
    )
    return archive_table.read().select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        "msg_date",
        F.octet_length("msg_value").alias("value_bytes"),
        message_text().alias("message"),
    )


def stream_message_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count deliveries, bytes and all-null profiles per minute."""
    workspace = Workspace(spark, out_dir)
    rates_table = monitors.open_rates(spark, workspace.path("rates"))
    monitors.monitor_rate(
        Feed(spark, data_dir).topic(), rates_table, workspace.run("rates")
    )
    return rates_table.read()


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each sliding window in which the response failure rate exceeds 25%."""
    workspace = Workspace(spark, out_dir)
    alerts_table = monitors.open_alerts(spark, workspace.path("alerts"))
    monitors.monitor_failures(
        Feed(spark, data_dir).response_stream(), alerts_table, workspace.run("alerts")
    )
    return alerts_table.read()


def stream_publish_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect producer runs by sessionizing the null-key messages in each partition."""
    workspace = Workspace(spark, out_dir)
    activity_table = monitors.open_activity(spark, workspace.path("activity"))
    monitors.monitor_activity(
        Feed(spark, data_dir).topic(), activity_table, workspace.run("activity")
    )
    return monitors.sessionize_bursts(activity_table.read())


def stream_drop_resends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the topic, dropping values resent within ten minutes."""
    workspace = Workspace(spark, out_dir)
    deduplicated_table = resends.open_deduplicated_messages(
        spark, workspace.path("originals")
    )
    resends.drop_resends(
        Feed(spark, data_dir).topic(), deduplicated_table, workspace.run("originals")
    )
    return deduplicated_table.read().select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        F.octet_length("msg_value").alias("value_bytes"),
    )


def stream_latest_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest profile for each username."""
    workspace = Workspace(spark, out_dir)
    profiles_table = accounts.open_latest_profiles(
        spark, workspace.path("latest_profiles")
    )
    accounts.track_latest_profiles(
        Feed(spark, data_dir).topic(), profiles_table, workspace.run("latest_profiles")
    )
    return profiles_table.read().drop("topic")


def stream_flag_returning_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag returning users by matching each incoming sign-up to the stored users on email."""
    feed = Feed(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    flagged_table = accounts.open_flagged_sign_ups(
        spark, workspace.path("marked_sign_ups")
    )
    accounts.flag_returning_users(
        feed.topic(),
        feed.stored_users(),
        flagged_table,
        workspace.run("marked_sign_ups"),
    )
    return flagged_table.read()


def stream_confirm_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Confirm which fetched profiles appeared on the topic within five minutes."""
    feed = Feed(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    confirmations = DeliveryConfirmations(spark, workspace.path("confirmations"))
    confirmations.follow(
        feed.response_stream(), feed.topic(), workspace.run("confirmations")
    )
    return confirmations.read()

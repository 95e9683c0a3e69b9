"""Streaming metrics: message rate, failure alerts and publishing bursts.

Each monitor is a streaming aggregation that writes its updated rows after every micro-batch.
There is no watermark because messages can arrive days late. State holds one row per time
bucket, so it grows with elapsed time rather than message volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.profiles import is_blank_profile
from rosterflow.functions.times import to_micros, micros_between, time_bucket
from rosterflow.operators.messages import decode_messages
from rosterflow.operators.responses import validate_responses
from rosterflow.operators.versions import get_latest_records
from rosterflow.sources.folders import MergeOnReadTable
from rosterflow.sources.topics import Topic
from rosterflow.streaming.runner import StreamRun

SESSION_GAP = timedelta(minutes=2)


def open_rates(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of current per-minute message counts."""
    schema = (
        "minute_start TIMESTAMP, deliveries BIGINT, value_bytes BIGINT, blank BIGINT"
    )
    return _open_counts(spark, path, schema, ["minute_start"], "deliveries")


def monitor_rate(topic: Topic, rates: MergeOnReadTable, run: StreamRun) -> None:
    """Count deliveries, bytes and blank profiles per minute of event time."""
    minute_counts = (
        decode_messages(topic.stream())
        .groupBy(F.window("msg_time", "1 minute")["start"].alias("minute_start"))
        .agg(*_volume_aggregates(), F.count_if(is_blank_profile()).alias("blank"))
    )
    run.each_update(minute_counts, rates.append)


def open_alerts(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of current response counts and alert status per window."""
    schema = "window_start TIMESTAMP, responses BIGINT, failed BIGINT, failure_rate DOUBLE, alert BOOLEAN"
    return _open_counts(spark, path, schema, ["window_start"], "responses")


def monitor_failures(
    responses: DataFrame,
    alerts: MergeOnReadTable,
    run: StreamRun,
    min_responses: int = 5,
    max_failure_rate: float = 0.25,
) -> None:
    """Flag high response failure rates over 30-second windows that slide every 10 seconds."""
    should_alert = (F.col("responses") >= min_responses) & (
        F.col("failure_rate") > max_failure_rate
    )
    window_stats = (
        validate_responses(responses)
        .groupBy(
            F.window("requested_at", "30 seconds", "10 seconds")["start"].alias(
                "window_start"
            )
        )
        .agg(F.count("*").alias("responses"), F.count("reason").alias("failed"))
        .withColumn("failure_rate", F.expr("failed / responses"))
        .withColumn("alert", should_alert)
    )
    run.each_update(window_stats, alerts.append)


def open_activity(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of current null-key message counts per partition and time bucket."""
    schema = (
        "msg_partition INT, slot BIGINT, first_time TIMESTAMP, last_time TIMESTAMP, "
        "deliveries BIGINT, value_bytes BIGINT"
    )
    return _open_counts(spark, path, schema, ["msg_partition", "slot"], "deliveries")


def monitor_activity(topic: Topic, activity: MergeOnReadTable, run: StreamRun) -> None:
    """Count the producer's messages (those with a null key) in time buckets of length SESSION_GAP.

    A session-ending gap cannot fit inside a bucket, so bursts can be derived from the buckets
    alone. A session window would instead shuffle all of a partition's messages to one task.
    """
    bucket_counts = (
        topic.stream()
        .where(F.isnull("msg_key"))
        .groupBy("msg_partition", time_bucket("msg_time", SESSION_GAP).alias("slot"))
        .agg(
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
            *_volume_aggregates()
        )
    )
    run.each_update(bucket_counts, activity.append)


def sessionize_bursts(bucket_counts: DataFrame) -> DataFrame:
    """Merge each partition's time buckets (at most 720 per day) into bursts, splitting on gaps over SESSION_GAP."""
    partition_window = Window.partitionBy("msg_partition").orderBy("slot")
    gap_micros = micros_between(F.lag("last_time").over(partition_window), "first_time")
    return (
        bucket_counts.withColumn("after_pause", gap_micros > to_micros(SESSION_GAP))
        .withColumn("burst", F.count_if("after_pause").over(partition_window))
        .groupBy("msg_partition", "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("value_bytes").alias("value_bytes"),
        )
        .drop("burst")
    )


def _volume_aggregates() -> list[Column]:
    value_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0))
    return [F.count("*").alias("deliveries"), F.sum(value_bytes).alias("value_bytes")]


def _open_counts(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], count_col: str
) -> MergeOnReadTable:
    """Open a table of running counts. Counts only increase, so the highest per key is the latest."""
    return MergeOnReadTable(
        spark, path, schema, lambda df: get_latest_records(df, keys, [count_col])
    )

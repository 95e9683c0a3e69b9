"""A deduplicated copy of the topic, without the resends that producer retries write at new offsets.

A message is a resend if the same value occurred at most ten minutes earlier. Within a time bucket
of that length, only the first occurrence can be an original, so each micro-batch is reduced to one
candidate per value and bucket, however often the value occurs. A late message can reclassify an
original as a resend, but never the reverse, so each classification is updated at most once.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.times import to_micros, micros_between, time_bucket, utc_date
from rosterflow.operators.versions import get_latest_records
from rosterflow.schemas import MESSAGES_SCHEMA, POSITION
from rosterflow.scratch import cached
from rosterflow.sources.folders import MergeOnReadTable
from rosterflow.sources.topics import Topic
from rosterflow.streaming.history import get_related_history
from rosterflow.streaming.runner import StreamRun

RESEND_WINDOW = timedelta(minutes=10)

_ORDER_COLUMNS = ("msg_time", "msg_partition", "msg_offset")


def open_deduplicated_messages(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of deduplicated messages. Its files also hold the state needed by later micro-batches."""

    def exclude_resends(df: DataFrame) -> DataFrame:
        messages = df.drop("digest", "last_time", "day")
        return (
            get_latest_records(messages, POSITION, ["resend"])
            .where("NOT resend")
            .drop("resend")
        )

    schema = f"{MESSAGES_SCHEMA}, digest BINARY, last_time TIMESTAMP, resend BOOLEAN, day DATE"
    return MergeOnReadTable(spark, path, schema, exclude_resends, ("day",))


def drop_resends(topic: Topic, originals: MergeOnReadTable, run: StreamRun) -> None:
    """Copy original messages from the topic, retracting any that late data reclassifies as resends."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(_select_candidates(batch_df)) as candidates:
            history_df = get_related_history(
                originals, candidates, "msg_time", RESEND_WINDOW
            ).drop("msg_key", "msg_value")
            originals.append(_classify_resends(candidates, history_df))

    run.each_batch(topic.stream(), process_batch)


def _select_candidates(batch_df: DataFrame) -> DataFrame:
    """Return the first message per value and time bucket, with the timestamp of the last occurrence."""
    # A message with a null or empty value is never a resend, so hash its position to get a unique digest.
    position_digest = F.sha2(F.concat_ws(":", *POSITION), 224)
    digest = F.when(
        F.octet_length("msg_value") > 0, F.sha2("msg_value", 256)
    ).otherwise(position_digest)
    return (
        batch_df.groupBy(
            F.unhex(digest).alias("digest"), time_bucket("msg_time", RESEND_WINDOW)
        )
        .agg(
            F.min_by(F.struct(*batch_df.columns), F.struct(*_ORDER_COLUMNS)).alias(
                "first"
            ),
            F.max("msg_time").alias("last_time"),
        )
        .select("first.*", "digest", "last_time", utc_date("last_time").alias("day"))
    )


def _classify_resends(candidates: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the candidates with a resend flag, plus any history rows newly classified as resends."""
    digest_window = Window.partitionBy("digest")
    # Use a range frame over rank instead of a row frame, so a replayed candidate is not a resend of itself.
    preceding_window = digest_window.orderBy("rank").rangeBetween(
        Window.unboundedPreceding, -1
    )
    gap_micros = micros_between(F.max("last_time").over(preceding_window), "msg_time")
    return (
        candidates.unionByName(
            history_df.withColumnRenamed("resend", "was"), allowMissingColumns=True
        )
        .withColumn("rank", F.rank().over(digest_window.orderBy(*_ORDER_COLUMNS)))
        .withColumn(
            "resend", F.coalesce(gap_micros <= to_micros(RESEND_WINDOW), F.lit(False))
        )
        .where("was IS NULL OR (resend AND NOT was)")
        .withColumn("msg_value", F.expr("if(resend, NULL, msg_value)"))
    )

"""Producer jobs that publish valid responses as messages and quarantine the rest."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.profiles import profile_digest
from rosterflow.operators.messages import (
    decode_messages,
    deduplicate_messages,
    encode_profile,
)
from rosterflow.operators.responses import validate_responses, flatten_profiles
from rosterflow.operators.runs import RUN_DURATION, summarize_runs, with_deadline_flag
from rosterflow.schemas import PRODUCER_PARTITION, PROFILE_FIELDS, REPAIR_PARTITION
from rosterflow.scratch import cached, materialize
from rosterflow.sources.folders import MergeOnReadTable
from rosterflow.sources.topics import Topic

_FAILED_RESPONSE_SCHEMA = (
    "response_id BIGINT, run_id BIGINT, requested_at TIMESTAMP, http_status INT, "
    "reason STRING, missing_paths STRING, body STRING"
)

_COPIES_PER_CHUNK = 10_000


def open_quarantine(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of failed responses, with body and failure reason, deduplicated by response_id."""
    return MergeOnReadTable(
        spark,
        path,
        _FAILED_RESPONSE_SCHEMA,
        lambda df: df.dropDuplicates(["response_id"]),
    )


def prepare_messages(responses: DataFrame) -> DataFrame:
    """Validate responses, setting ``msg_value`` for valid ones and keeping ``body`` only for failures."""
    is_valid = F.isnull("reason")
    payloads = {
        "msg_value": F.when(is_valid, encode_profile()),
        "body": F.when(~is_valid, F.col("body")),
    }
    return validate_responses(responses).withColumns(payloads).drop(*PROFILE_FIELDS)


def quarantine_failures(validated: DataFrame, quarantine: MergeOnReadTable) -> None:
    """Append responses that failed validation to the quarantine table."""
    quarantine.append(validated.where(F.isnotnull("reason")))


def publish_responses(
    responses: DataFrame,
    topic: Topic,
    quarantine: MergeOnReadTable,
    partition: int = PRODUCER_PARTITION,
) -> None:
    """Publish one keyless message per valid response and quarantine the rest.

    Each body is parsed once. The response_id is used as the requested offset in ``partition``,
    so reruns are idempotent on a Parquet-backed topic.
    """
    with cached(prepare_messages(responses)) as prepared:
        _publish_or_quarantine(prepared, topic, quarantine, partition)


def publish_runs(
    responses: DataFrame,
    runs: DataFrame,
    topic: Topic,
    quarantine: MergeOnReadTable,
    run_duration: timedelta = RUN_DURATION,
) -> DataFrame:
    """Publish responses requested before their run's deadline and return a summary of each run."""
    with cached(
        with_deadline_flag(prepare_messages(responses), runs, run_duration)
    ) as prepared:
        _publish_or_quarantine(
            prepared.where("in_time"), topic, quarantine, PRODUCER_PARTITION
        )
        return materialize(summarize_runs(prepared, runs))


def republish_missing(
    responses: DataFrame, deliveries: DataFrame, topic: Topic
) -> DataFrame:
    """Republish each profile once for every fetch that has no corresponding message in ``deliveries``.

    Returns the profiles that had missing messages, with their counts before the repair.
    """
    fetched = (
        flatten_profiles(responses)
        .groupBy(*PROFILE_FIELDS)
        .agg(
            F.min("response_id").alias("first_response_id"),
            F.count("*").alias("fetched"),
        )
    )
    digest = profile_digest().alias("digest")
    published = (
        deduplicate_messages(decode_messages(deliveries), digest)
        .groupBy("digest")
        .count()
    )
    missing_profiles = materialize(
        fetched.select("*", digest)
        .join(published, "digest", "left")
        .selectExpr(
            "first_response_id",
            *PROFILE_FIELDS,
            "fetched",
            "coalesce(count, 0) AS on_topic",
        )
        .withColumn("republished", F.expr("fetched - on_topic"))
        .where("republished > 0")
    )
    messages = _replicate_rows(
        missing_profiles.select(encode_profile().alias("msg_value"), "republished"),
        "republished",
    )
    existing_repairs = deliveries.where(F.col("msg_partition") == REPAIR_PARTITION)
    (next_offset,) = existing_repairs.selectExpr(
        "coalesce(max(msg_offset) + 1, 0)"
    ).first()
    topic.publish(
        messages.select(
            F.lit(REPAIR_PARTITION).alias("msg_partition"),
            (next_offset + F.monotonically_increasing_id()).alias("msg_offset"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            F.current_timestamp().alias("msg_time"),
        )
    )
    return missing_profiles


def _publish_or_quarantine(
    prepared: DataFrame, topic: Topic, quarantine: MergeOnReadTable, partition: int
) -> None:
    topic.publish(
        prepared.where(F.isnull("reason")).select(
            F.lit(partition).alias("msg_partition"),
            F.col("response_id").alias("msg_offset"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            F.col("requested_at").alias("msg_time"),
        )
    )
    quarantine_failures(prepared, quarantine)


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. Large counts are first split into chunks and spread across tasks."""
    return (
        df.withColumn(
            "_first",
            F.expr(f"explode(sequence(1L, {count_col}, {_COPIES_PER_CHUNK}L))"),
        )
        .repartition(*df.columns, "_first")
        .withColumn(
            "_last", F.least(count_col, F.col("_first") + _COPIES_PER_CHUNK - 1)
        )
        .withColumn("_copy", F.explode(F.sequence("_first", "_last")))
        .select(df.columns)
    )

"""Streaming jobs that track each account's latest profile and flag returning users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.text import normalize_key
from rosterflow.operators.accounts import (
    decode_account_messages,
    summarize_stored_emails,
    latest_per_account,
)
from rosterflow.operators.messages import decode_messages
from rosterflow.operators.skew import join_salted, narrowed_to
from rosterflow.schemas import PROFILE_FIELDS, string_columns_ddl
from rosterflow.scratch import cached, create_scratch_dir
from rosterflow.sources.folders import MicroBatchTable, MergeOnReadTable
from rosterflow.sources.topics import Topic
from rosterflow.streaming.runner import StreamRun, get_batch_name


def open_latest_profiles(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table holding each username's latest message and first-seen timestamp."""
    schema = (
        f"{string_columns_ddl(PROFILE_FIELDS)}, msg_time TIMESTAMP, "
        "topic STRING, msg_partition INT, msg_offset BIGINT, first_time TIMESTAMP"
    )
    return MergeOnReadTable(spark, path, schema, latest_per_account)


def track_latest_profiles(
    topic: Topic, profiles: MergeOnReadTable, run: StreamRun
) -> None:
    """Append the latest message per username from each micro-batch.

    All state lives in the table, so the number of accounts is not limited by executor memory.
    """
    run.each_batch(
        topic.stream().drop("msg_key"),
        lambda batch_df, _: profiles.append(
            latest_per_account(decode_account_messages(batch_df))
        ),
    )


def open_flagged_sign_ups(spark: SparkSession, path: str) -> MicroBatchTable:
    """Open the table with one row per delivery, summarizing the stored users that match its email."""
    schema = (
        "msg_partition INT, msg_offset BIGINT, email_key STRING, "
        "stored_matches BIGINT, first_stored_id STRING"
    )
    return MicroBatchTable(spark, path, schema)


def flag_returning_users(
    topic: Topic,
    users: DataFrame,
    flagged_sign_ups: MicroBatchTable,
    run: StreamRun,
    users_per_bucket: int = 1_000_000,
) -> None:
    """Enrich each delivery with the number of ``users`` matching its email and the id of the first match.

    The email lookup table is written once, partitioned by hash bucket. Each micro-batch reads only the buckets it needs.
    """
    emails = summarize_stored_emails(users)
    spark = users.sparkSession
    bucket = F.pmod(
        F.hash("email_key"), F.lit(users.count() // users_per_bucket + 1)
    ).alias("bucket")
    schema = emails.select("*", bucket).schema.toDDL()
    email_lookup = MergeOnReadTable(
        spark, create_scratch_dir(spark), schema, DataFrame.distinct, ("bucket",)
    )
    email_lookup.append(emails.select("*", bucket))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sign_ups = decode_messages(batch_df, ["email"]).select(
            "msg_partition", "msg_offset", normalize_key("email").alias("email_key")
        )
        with cached(sign_ups):
            partitions = (
                f"bucket={bucket_id}"
                for (bucket_id,) in sign_ups.select(bucket).distinct().collect()
            )
            matches = narrowed_to(
                email_lookup.appended_in(partitions), sign_ups, "email_key"
            )
            enriched_df = join_salted(sign_ups, matches, ["email_key"], "left").fillna(
                {"stored_matches": 0}
            )
            flagged_sign_ups.append(enriched_df, get_batch_name(batch_df, batch_id))

    run.each_batch(
        topic.stream().select("msg_partition", "msg_offset", "msg_value"), process_batch
    )

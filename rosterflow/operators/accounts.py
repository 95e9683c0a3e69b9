"""Account state derived from the topic, keyed by username or by email."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import is_missing, normalize_key
from rosterflow.operators.messages import decode_messages
from rosterflow.schemas import POSITION, PROFILE_FIELDS


def decode_account_messages(deliveries: DataFrame) -> DataFrame:
    """Decode messages and keep those with a username. ``first_time`` is initialized to the message time."""
    return (
        decode_messages(deliveries)
        .where(F.col("username") != "")
        .select(
            *PROFILE_FIELDS,
            "msg_time",
            *POSITION,
            F.col("msg_time").alias("first_time")
        )
    )


def latest_per_account(messages: DataFrame) -> DataFrame:
    """Return the latest account message for each username, with the earliest ``first_time``.

    The output has the same columns as the input, so results from several batches can be merged again.
    """
    value_cols = [
        name for name in messages.columns if name not in ("username", "first_time")
    ]
    latest = F.max_by(
        F.struct(*value_cols), F.struct("msg_time", "msg_partition", "msg_offset")
    )
    return (
        messages.groupBy("username")
        .agg(latest.alias("newest"), F.min("first_time").alias("first_time"))
        .select("username", "newest.*", "first_time")
        .select(messages.columns)
    )


def summarize_stored_emails(users: DataFrame) -> DataFrame:
    """Return the stored row count and the id of the earliest row for each ``email_key``."""
    return (
        users.where(~is_missing("email"))
        .groupBy(normalize_key("email").alias("email_key"))
        .agg(
            F.count("*").alias("stored_matches"),
            F.min(F.struct("written_at", "id"))["id"].alias("first_stored_id"),
        )
    )

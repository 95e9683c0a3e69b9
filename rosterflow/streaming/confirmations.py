"""Confirm that fetched profiles reached the topic, matching on content because there is no shared id.

A message confirms a response if it has the same profile and follows within five minutes. A
stream-stream join would keep unbounded state for both sides and pair every response for a hot
account with every one of its messages. Instead, both streams write a compact event per row, and
each response is matched only to the next message with the same profile digest.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.profiles import profile_digest
from rosterflow.functions.times import to_micros, micros_between, utc_date
from rosterflow.operators.messages import decode_messages
from rosterflow.operators.responses import flatten_profiles
from rosterflow.operators.sequences import Sequences, min_after
from rosterflow.scratch import cached
from rosterflow.sources.folders import MergeOnReadTable
from rosterflow.sources.topics import Topic
from rosterflow.streaming.history import get_related_history
from rosterflow.streaming.runner import StreamRun

CONFIRMATION_WINDOW = timedelta(minutes=5)

_EVENTS_SCHEMA = (
    "digest BINARY, time TIMESTAMP, is_message BOOLEAN, response_id BIGINT, day DATE"
)
_CONFIRMATIONS_SCHEMA = (
    "response_id BIGINT, requested_at TIMESTAMP, confirmed_at TIMESTAMP"
)


class DeliveryConfirmations:
    """Tracks the earliest confirming message seen so far for each valid response."""

    def __init__(self, spark: SparkSession, path: str):
        self._events = MergeOnReadTable(
            spark, f"{path}/events", _EVENTS_SCHEMA, DataFrame.distinct, ("day",)
        )
        self._verdicts = MergeOnReadTable(
            spark,
            f"{path}/verdicts",
            _CONFIRMATIONS_SCHEMA,
            _get_earliest_confirmations,
        )

    def follow(self, responses: DataFrame, topic: Topic, run: StreamRun) -> None:
        """Match a response stream against the topic's messages. Either side may arrive first."""
        digest = profile_digest().alias("digest")
        response_events = flatten_profiles(
            responses, keep=["response_id", "requested_at"]
        ).select(digest, F.col("requested_at").alias("time"), "response_id")
        message_events = decode_messages(topic.stream()).select(
            digest, F.col("msg_time").alias("time")
        )
        events = response_events.unionByName(
            message_events, allowMissingColumns=True
        ).withColumns({"is_message": F.isnull("response_id"), "day": utc_date("time")})
        run.each_batch(events, self._match)

    def read(self) -> DataFrame:
        """Return response_id, requested_at, confirmed and confirmed_at for each response."""
        return self._verdicts.read()

    def _match(self, batch_df: DataFrame, _: int) -> None:
        """Write the confirmation status of new responses and of earlier ones confirmed by a new message."""
        with cached(batch_df):
            history_df = get_related_history(
                self._events, batch_df, "time", CONFIRMATION_WINDOW
            ).withColumn("is_new", F.lit(False))
            events = batch_df.withColumn("is_new", F.lit(True)).unionByName(history_df)
            message = F.when(F.col("is_message"), F.struct("time", "is_new"))
            is_within_window = micros_between("time", "next.time") <= to_micros(
                CONFIRMATION_WINDOW
            )
            self._verdicts.append(
                Sequences.of(events, ["digest"], ["time", "is_message"])
                .annotate(next=min_after(message))
                .rows.withColumn(
                    "confirmed_at", F.when(is_within_window, F.col("next.time"))
                )
                .where(
                    "NOT is_message AND (is_new OR (next.is_new AND confirmed_at IS NOT NULL))"
                )
                .withColumnRenamed("time", "requested_at")
            )
            self._events.append(batch_df)


def _get_earliest_confirmations(verdicts: DataFrame) -> DataFrame:
    min_confirmed_at = F.min("confirmed_at")
    return verdicts.groupBy("response_id", "requested_at").agg(
        min_confirmed_at.isNotNull().alias("confirmed"),
        min_confirmed_at.alias("confirmed_at"),
    )

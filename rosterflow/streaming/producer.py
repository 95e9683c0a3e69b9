"""The incremental producer job and the end-to-end pipeline from responses to the users table."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.jobs.publish import publish_responses
from rosterflow.operators.runs import RUN_DURATION
from rosterflow.schemas import PRODUCER_PARTITION, RESPONSES_SCHEMA
from rosterflow.sources.folders import BYTES_PER_BATCH, MergeOnReadTable, stream_parquet
from rosterflow.sources.topics import Topic
from rosterflow.sources.users import UsersTable
from rosterflow.streaming.consumer import consume
from rosterflow.streaming.runner import StreamRun


def produce(
    responses: DataFrame,
    topic: Topic,
    quarantine: MergeOnReadTable,
    run: StreamRun,
    partition: int = PRODUCER_PARTITION,
) -> int:
    """Publish a stream's unprocessed responses and return the number of micro-batches."""
    return run.each_batch(
        responses,
        lambda batch_df, _: publish_responses(batch_df, topic, quarantine, partition),
    )


def produce_until_deadline(
    spark: SparkSession,
    landing_dir: str,
    topic: Topic,
    quarantine: MergeOnReadTable,
    checkpoint_dir: str,
    seconds: float = RUN_DURATION.total_seconds(),
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> int:
    """Publish responses from a directory for a limited time. Return the micro-batch count, or 0 if nothing is new.

    The run may exceed the deadline by at most one micro-batch. Each micro-batch reads one or more whole files.
    """
    responses = stream_parquet(spark, landing_dir, RESPONSES_SCHEMA, bytes_per_batch)
    return produce(
        responses, topic, quarantine, StreamRun(checkpoint_dir, seconds=seconds)
    )


def produce_and_consume(
    responses: DataFrame,
    topic: Topic,
    quarantine: MergeOnReadTable,
    table: UsersTable,
    checkpoint_dir: str,
    partition: int = PRODUCER_PARTITION,
) -> None:
    """Publish the available responses, consume the topic into the users table, then stop."""
    produce(
        responses,
        topic.create(),
        quarantine,
        StreamRun(f"{checkpoint_dir}/producer"),
        partition,
    )
    consume(topic, table, StreamRun(f"{checkpoint_dir}/consumer"))

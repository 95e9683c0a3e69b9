"""Kafka-backed and Parquet-backed topics. Both return rows matching MESSAGES_SCHEMA."""

import json
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.schemas import DEFAULT_TOPIC, MESSAGES_SCHEMA
from rosterflow.sources import files
from rosterflow.sources.folders import (
    BYTES_PER_BATCH,
    append_parquet,
    stream_parquet,
    exclude_replaced_files,
)

# The Kafka connector's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2


class Topic(Protocol):
    """A named message log with at-least-once delivery."""

    name: str

    def create(self) -> Self:
        """Ensure the topic is readable before anything is published, and return it."""

    def read(self) -> DataFrame:
        """Read all retained messages, including redeliveries."""

    def stream(self, starting_offsets: Mapping[int, int] | None = None) -> DataFrame:
        """Read the topic as a stream, skipping expired messages without failing.

        ``starting_offsets`` maps partitions to the first offset to read. Other partitions start at their earliest.
        """

    def publish(self, messages: DataFrame) -> None:
        """Append messages, blocking until all are written.

        Expects msg_key, msg_value and msg_time, plus a proposed position in msg_partition and
        msg_offset. A broker assigns its own timestamp, partition and offset.
        """


@dataclass(frozen=True)
class ParquetTopic:
    """A topic stored as Parquet files. Several topics may share one directory.

    There is no broker to assign offsets, so messages keep the partition and offset set by their
    writer, and republishing them only creates duplicate deliveries. Give each independent
    writer its own negative partition number, which cannot collide with a Kafka partition.
    """

    spark: SparkSession
    path: str
    name: str = DEFAULT_TOPIC
    bytes_per_batch: int = BYTES_PER_BATCH

    def create(self) -> Self:
        files.make_dirs(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        df = self.spark.read.schema(MESSAGES_SCHEMA).parquet(self.path)
        return exclude_replaced_files(df, self.path).where(F.col("topic") == self.name)

    def stream(self, starting_offsets: Mapping[int, int] | None = None) -> DataFrame:
        df = stream_parquet(
            self.spark,
            self.path,
            MESSAGES_SCHEMA,
            self.bytes_per_batch,
            may_expire=True,
        )
        df = exclude_replaced_files(df, self.path).where(F.col("topic") == self.name)
        return (
            df.where(_build_offset_predicate(sorted(starting_offsets.items())))
            if starting_offsets
            else df
        )

    def publish(self, messages: DataFrame) -> None:
        df = messages.select(
            F.lit(self.name).alias("topic"),
            F.col("msg_partition").cast("int"),
            F.col("msg_offset").cast("bigint"),
            "msg_key",
            "msg_value",
            "msg_time",
        )
        append_parquet(df, self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, for example security settings or ``startingOffsets``.
    """

    spark: SparkSession
    brokers: str
    name: str = DEFAULT_TOPIC
    messages_per_batch: int = 10_000_000
    messages_per_task: int = 500_000
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return options that start at the earliest offset, tolerate data loss and split large partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(self.messages_per_task),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return options that require all in-sync replicas to acknowledge each message."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def create(self) -> Self:
        """No-op: Kafka topics are auto-created on first use or created by an administrator."""
        return self

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka")
        return from_kafka_records(reader.options(**self.read_options()).load())

    def partitions(self) -> list[int]:
        """Fetch the topic's partition ids from the brokers."""
        properties = self.spark._jvm.java.util.Properties()
        for option, value in self.read_options().items():
            if option.startswith("kafka."):
                properties.put(option.removeprefix("kafka."), value)
        with closing(
            self.spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(
                properties
            )
        ) as admin:
            description = (
                admin.describeTopics([self.name]).allTopicNames().get()[self.name]
            )
            return [partition.partition() for partition in description.partitions()]

    def stream(self, starting_offsets: Mapping[int, int] | None = None) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **self.read_options(),
        }
        if starting_offsets:
            # The connector requires explicit starting offsets to cover every partition.
            offsets = {
                partition: starting_offsets.get(partition, _EARLIEST_OFFSET)
                for partition in self.partitions()
            }
            options["startingOffsets"] = json.dumps({self.name: offsets})
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.format("kafka").mode("append").options(
            **self.write_options()
        ).save()


def _build_offset_predicate(offsets: Sequence[tuple[int, int]]) -> str:
    """Build a starting-offset predicate for Parquet pushdown, as a binary search over sorted partitions."""
    if len(offsets) == 1:
        return "(msg_partition != {} OR msg_offset >= {}L)".format(*offsets[0])
    mid = len(offsets) // 2
    pivot = offsets[mid][0]
    left = _build_offset_predicate(offsets[:mid])
    right = _build_offset_predicate(offsets[mid:])
    return (
        f"(msg_partition < {pivot} AND {left} OR msg_partition >= {pivot} AND {right})"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match MESSAGES_SCHEMA."""
    return records.selectExpr(
        "topic",
        "partition AS msg_partition",
        "offset AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS msg_time",
    )

"""The tables of a sign-up feed, stored as ``<name>.parquet`` in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterflow import schemas
from rosterflow.sources.folders import stream_parquet
from rosterflow.sources.topics import ParquetTopic


@dataclass(frozen=True)
class Feed:
    """Reads each table with its declared schema. A table may be a single file or a directory."""

    spark: SparkSession
    folder: str

    def responses(self) -> DataFrame:
        """Return one row per landed HTTP response."""
        return self._read("api_responses", schemas.RESPONSES_SCHEMA)

    def response_stream(self) -> DataFrame:
        """Return the responses as a streaming DataFrame."""
        return stream_parquet(
            self.spark, self._path("api_responses"), schemas.RESPONSES_SCHEMA
        )

    def producer_runs(self) -> DataFrame:
        """Return one row per producer run."""
        return self._read("producer_runs", schemas.PRODUCER_RUNS_SCHEMA)

    def messages(self) -> DataFrame:
        """Return one row per message delivery, across all topics."""
        return self._read("topic_messages", schemas.MESSAGES_SCHEMA)

    def topic(self, name: str = schemas.DEFAULT_TOPIC) -> ParquetTopic:
        """Return the named topic, backed by the feed's message deliveries."""
        return ParquetTopic(self.spark, self._path("topic_messages"), name)

    def consumer_reads(self) -> DataFrame:
        """Return one row per consumer attempt to process an offset range."""
        return self._read("consumer_reads", schemas.CONSUMER_READS_SCHEMA)

    def stored_users(self) -> DataFrame:
        """Return the users stored before the oldest retained message."""
        return self._read("stored_users", schemas.STORED_USERS_SCHEMA)

    def user_writes(self) -> DataFrame:
        """Return the pending full-row inserts."""
        return self._read("user_writes", schemas.USER_WRITES_SCHEMA)

    def labelled_pairs(self) -> DataFrame:
        """Return candidate duplicate registration pairs, most of which are labelled."""
        return self._read("reviewed_pairs", schemas.LABELLED_PAIRS_SCHEMA)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

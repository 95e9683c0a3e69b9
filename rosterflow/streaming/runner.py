"""Start and stop Structured Streaming queries, with an optional time limit."""

import logging
import math
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterflow.scratch import scratch_scope
from rosterflow.session import overridden, get_shuffle_partitions

_POLL_SECONDS = 0.2

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming query, using ``progress`` as its checkpoint location.

    By default a run processes the input available at startup and then stops. With ``follow``
    it keeps waiting for new data, and triggers a micro-batch at most every ``interval`` seconds.

    The ``seconds`` time limit is checked between batches. A run always completes its first batch,
    never interrupts one, and starts no more after the deadline, so repeated runs drain any backlog.

    Each state store partition writes files in every batch, so small state should use fewer
    partitions than the session's shuffles. ``state_partitions`` cannot change after the first run.
    """

    progress: str
    follow: bool = False
    seconds: float | None = None
    interval: int = 0
    state_partitions: int = 32

    def each_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> int:
        """Call ``write_batch`` with each micro-batch and its ID. Return the batch count when the run ends.

        A batch is committed only after ``write_batch`` returns, so it is replayed after a failure.
        """
        gate = _Gate(write_batch, self.seconds)
        return self._finish(self._start(stream_df.writeStream, gate), gate)

    def each_update(
        self, aggregated_df: DataFrame, write_batch: Callable[[DataFrame], None]
    ) -> int:
        """Call ``write_batch`` with the updated rows of a small streaming aggregation after each micro-batch."""
        spark = aggregated_df.sparkSession
        gate = _Gate(lambda df, _: write_batch(df), self.seconds)
        with overridden(
            spark,
            "spark.sql.shuffle.partitions",
            min(self.state_partitions, get_shuffle_partitions(spark)),
        ):
            query = self._start(aggregated_df.writeStream.outputMode("update"), gate)
        return self._finish(query, gate)

    def _start(self, writer: DataStreamWriter, gate: "_Gate") -> StreamingQuery:
        trigger = (
            {"processingTime": f"{self.interval} seconds"}
            if self.follow
            else {"availableNow": True}
        )
        return (
            writer.foreachBatch(gate.write)
            .option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )

    def _finish(self, query: StreamingQuery, gate: "_Gate") -> int:
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if self.follow and gate.close_if_idle(query):
                    break
        except StreamingQueryException:
            if not gate.is_closed:
                raise
        finally:
            query.stop()
        _log.info(
            "The run is over after %d batches; its progress is recorded in %s",
            gate.batches,
            self.progress,
        )
        return gate.batches


class DeadlineExceeded(Exception):
    """Raised to reject a batch before any of it is written. Spark logs it, but the run ends normally."""


class _Gate:
    """Forwards micro-batches to a write callback until the deadline.

    Spark has no API for stopping between batches. However, it only starts a batch after committing
    the previous one, so rejecting a batch stops the query exactly at a batch boundary.
    """

    def __init__(
        self, write_batch: Callable[[DataFrame, int], None], seconds: float | None
    ):
        self._write = write_batch
        self._deadline = math.inf if seconds is None else time.monotonic() + seconds
        self._lock = threading.Lock()
        self.batches = 0
        self.is_closed = False

    def write(self, batch: DataFrame, number: int) -> None:
        with self._lock:
            self.is_closed |= self.batches > 0 and time.monotonic() >= self._deadline
            if self.is_closed:
                raise DeadlineExceeded(f"Batch {number} is left for the next run")
            self.batches += 1
        with scratch_scope():
            self._write(batch, number)

    def close_if_idle(self, query: StreamingQuery) -> bool:
        """Close if the deadline has passed and no batch is in progress. The query can then be stopped safely."""
        with self._lock:
            if self.is_closed or time.monotonic() < self._deadline:
                return False
            status = query.status
            is_busy = status["isTriggerActive"] and status["isDataAvailable"]
            has_polled_source = (
                self.batches > 0
                or status["message"].startswith("Waiting")
                or query.lastProgress
            )
            self.is_closed = bool(has_polled_source) and not is_busy
            return self.is_closed


def get_batch_name(batch: DataFrame, number: int) -> str:
    """Return a micro-batch name that is stable across replays and unique across queries."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{number:010d}"

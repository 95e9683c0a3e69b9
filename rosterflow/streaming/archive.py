"""A durable archive of a topic's raw messages, partitioned by UTC date."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.times import utc_date
from rosterflow.operators.messages import without_repeats
from rosterflow.operators.skew import exclude_keys
from rosterflow.schemas import MESSAGES_SCHEMA, POSITION
from rosterflow.sources import files
from rosterflow.sources.folders import (
    MergeOnReadTable,
    source_file_name,
    mark_replaced,
    read_replaced_names,
    exclude_replaced_files,
)
from rosterflow.sources.topics import Topic
from rosterflow.streaming.runner import StreamRun


class Archive(MergeOnReadTable):
    """A date-partitioned message table that supports copy-on-write deletes."""

    def appended(self) -> DataFrame:
        return exclude_replaced_files(super().appended(), self.path)

    def with_files(self) -> DataFrame:
        """Return all messages, including duplicates, with the source file name in ``file``."""
        return self.appended().withColumn("file", source_file_name())

    def remove(self, deletes_df: DataFrame) -> None:
        """Rewrite the files containing the given ``with_files`` rows, excluding messages at those positions."""
        file_names = [
            name for (name,) in deletes_df.select("file").distinct().collect()
        ]
        if file_names:
            affected_df = self.appended().where(source_file_name().isin(file_names))
            self.append(exclude_keys(affected_df, deletes_df, POSITION))
            mark_replaced(self.spark, self.path, file_names)

    def replaced_paths(self) -> list[str]:
        """List the replaced files that their owner has not yet deleted."""
        paths = (
            f"{self.path}/{name}"
            for name in sorted(read_replaced_names(self.spark, self.path))
        )
        return [
            files.qualify_path(self.spark, path)
            for path in paths
            if files.is_file(self.spark, path)
        ]


def open_archive(spark: SparkSession, path: str) -> Archive:
    """Open the archive, which deduplicates on read. To replay it, open the same path as a ParquetTopic."""
    return Archive(
        spark, path, f"{MESSAGES_SCHEMA}, msg_date DATE", without_repeats, ("msg_date",)
    )


def archive_topic(topic: Topic, archive: Archive, run: StreamRun) -> None:
    """Copy messages to the archive unchanged, partitioned by event date even if they arrive late."""
    messages = topic.stream().withColumn("msg_date", utc_date("msg_time"))
    run.each_batch(messages, lambda batch_df, _: archive.append(batch_df))

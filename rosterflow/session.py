"""Spark configuration helpers. The library works with any session; the one built here is for the CLI."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_spark_session() -> SparkSession:
    """Return the session configured by spark-submit, or a local session."""
    return (
        SparkSession.builder.appName("rosterflow")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(
    spark: SparkSession, setting: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)

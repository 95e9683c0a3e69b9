"""Machine learning plans. They have no reference SQL; tests evaluate model quality instead."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.models import anomalies, countries, duplicates
from rosterflow.sources.feed import Feed


def learn_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duplicate-user classifier on labelled pairs and score every pair."""
    feed = Feed(spark, data_dir)
    return duplicates.score_pairs(feed.labelled_pairs(), feed.stored_users())


def learn_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every user's country from names, postcode and phone."""
    return countries.infer_countries(Feed(spark, data_dir).stored_users())


def detect_unusual_messages(
    spark: SparkSession, data_dir: str, threshold: float | None = None
) -> DataFrame:
    """Fit an anomaly detection model, rank all messages and flag the anomalies."""
    return anomalies.detect_anomalies(
        Feed(spark, data_dir).topic().read(), threshold
    ).drop("topic")

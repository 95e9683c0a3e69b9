"""Plans that process the landed API responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.jobs import publish
from rosterflow.operators import layouts, messages, responses, runs
from rosterflow.plans.workspace import Workspace
from rosterflow.schemas import PROFILE_FIELDS
from rosterflow.sources.feed import Feed


def first_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first result of every response that has one as a JSON string, even if incomplete."""
    responses_df = responses.with_first_result(Feed(spark, data_dir).responses())
    return responses_df.where(F.isnotnull("result")).select(
        "response_id", F.to_json("result").alias("result")
    )


def format_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-line address of every valid response."""
    return flatten_profiles(spark, data_dir).select("response_id", "address")


def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the first result of every valid response into the eleven profile fields."""
    return responses.flatten_profiles(Feed(spark, data_dir).responses())


def flatten_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every complete profile in the responses, including those after the first result."""
    return responses.flatten_all_results(Feed(spark, data_dir).responses())


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid response's profile as a message without publishing it."""
    message = messages.encode_profile().cast("string").alias("message")
    return flatten_profiles(spark, data_dir).select("response_id", message)


def skip_failed_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the responses that cannot be published, and return them with the failure reason."""
    quarantine = publish.open_quarantine(
        spark, Workspace(spark, out_dir).path("quarantine")
    )
    publish.quarantine_failures(
        responses.validate_responses(Feed(spark, data_dir).responses()), quarantine
    )
    return quarantine.read().select(
        "response_id", "run_id", "http_status", "reason", "missing_paths"
    )


def publish_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all valid responses as a batch, and return the topic's decoded messages."""
    workspace = Workspace(spark, out_dir)
    topic = workspace.topic()
    quarantine = publish.open_quarantine(spark, workspace.path("quarantine"))
    publish.publish_responses(Feed(spark, data_dir).responses(), topic, quarantine)
    return messages.decode_messages(messages.without_repeats(topic.read())).select(
        "topic", "msg_key", messages.message_text().alias("message"), *PROFILE_FIELDS
    )


def publish_timed_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_length: timedelta = runs.RUN_DURATION,
) -> DataFrame:
    """Publish the profiles requested before each run's deadline, and count its responses by outcome."""
    feed = Feed(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    quarantine = publish.open_quarantine(spark, workspace.path("quarantine"))
    return publish.publish_runs(
        feed.responses(),
        feed.producer_runs(),
        workspace.topic(),
        quarantine,
        run_length,
    )


def republish_lost_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish and return the fetched profiles that are missing from the topic.

    The feed is read-only, so new messages are written to the workspace topic.
    """
    feed = Feed(spark, data_dir)
    output_topic = Workspace(spark, out_dir).topic()
    deliveries_df = feed.topic().read().unionByName(output_topic.read())
    return publish.republish_missing(feed.responses(), deliveries_df, output_topic)


def producer_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each day whether the daily run executed and fetched any profiles."""
    feed = Feed(spark, data_dir)
    return runs.compute_daily_coverage(feed.responses(), feed.producer_runs())


def api_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API latency per run. High latency reduces the number of profiles a timed run fetches."""
    return runs.summarize_response_times(Feed(spark, data_dir).responses())


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with three or more consecutive failed responses within a run."""
    return runs.find_outages(Feed(spark, data_dir).responses())


def response_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every nested JSON path and type in the API responses, with first and last seen times."""
    return layouts.summarize_response_paths(Feed(spark, data_dir).responses())

"""Producer run metrics: deadlines, daily coverage, response times and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.times import to_micros, micros_between
from rosterflow.operators.quantiles import exact_percentiles
from rosterflow.operators.responses import validate_responses
from rosterflow.operators.sequences import Sequences, sum_before
from rosterflow.operators.skew import join_small
from rosterflow.scratch import materialize

RUN_DURATION = timedelta(seconds=60)


def with_deadline_flag(
    responses: DataFrame, runs: DataFrame, run_duration: timedelta = RUN_DURATION
) -> DataFrame:
    """Return responses of known runs with ``in_time``, true if requested between run start and deadline."""
    elapsed_us = micros_between("started_at", "requested_at")
    in_time = F.coalesce(elapsed_us.between(0, to_micros(run_duration)), F.lit(False))
    return (
        join_small(responses, runs.select("run_id", "started_at"), ["run_id"], "inner")
        .withColumn("in_time", in_time)
        .drop("started_at")
    )


def summarize_runs(validated_responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the total, published, failed and out-of-time responses for each run."""
    counts = validated_responses.groupBy("run_id").agg(
        F.count("*").alias("responses"),
        F.expr("count_if(in_time AND reason IS NULL) AS published"),
        F.expr("count_if(in_time AND reason IS NOT NULL) AS failed"),
        F.expr("count_if(NOT in_time) AS out_of_time"),
    )
    return runs.select("run_id", "run_date").join(counts, "run_id", "left").fillna(0)


def compute_daily_coverage(
    responses: DataFrame, runs: DataFrame, run_duration: timedelta = RUN_DURATION
) -> DataFrame:
    """Count started runs and published profiles for every day from the first run to the last.

    Missed days are not backfilled, so their data is lost unless someone notices. ``status`` is
    no_run, no_profiles, manual_only (no scheduled run published a profile) or ok.
    """
    run_stats = summarize_runs(
        with_deadline_flag(validate_responses(responses), runs, run_duration), runs
    )
    calendar = runs.agg(F.sequence(F.min("run_date"), F.max("run_date")).alias("days"))
    status = F.expr("""CASE WHEN count(started_at) = 0 THEN 'no_run'
                WHEN sum(published) = 0 THEN 'no_profiles'
                WHEN count_if(run_type = 'scheduled' AND published > 0) = 0 THEN 'manual_only'
                ELSE 'ok' END""")
    return (
        calendar.select(F.explode("days").alias("run_date"))
        .join(
            runs.join(run_stats.select("run_id", "published"), "run_id"),
            "run_date",
            "left",
        )
        .groupBy("run_date")
        .agg(
            F.count("started_at").alias("started_runs"),
            F.coalesce(F.sum("published"), F.lit(0)).alias("profiles"),
            status.alias("status"),
        )
    )


def summarize_response_times(responses: DataFrame) -> DataFrame:
    """Count total and unanswered requests per run, with exact latency percentiles for answered ones."""
    request_counts = responses.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        F.count_if(F.isnull("elapsed_ms")).alias("unanswered"),
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "max_ms": 100}
    answered = responses.where(F.isnotnull("elapsed_ms"))
    latencies = exact_percentiles(
        answered, ["run_id"], "elapsed_ms", percentiles, bin_bits=4
    )
    return request_counts.join(latencies.drop("count"), "run_id", "left")


def find_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find maximal streaks of at least ``min_failures`` failed responses per run, in request order.

    Failures belong to the same streak if they are preceded by the same number of valid responses.
    """
    order = ["requested_at", "response_id"]
    validated = materialize(
        validate_responses(responses).select(
            "run_id", *order, F.isnull("reason").alias("usable")
        )
    )
    return (
        Sequences.of(validated, ["run_id"], order)
        .annotate(stretch=sum_before(F.col("usable").cast("int")))
        .rows.where("NOT usable")
        .groupBy("run_id", "stretch")
        .agg(
            F.min_by("response_id", F.struct(*order)).alias("first_response_id"),
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            F.count("*").alias("failures"),
        )
        .where(F.col("failures") >= min_failures)
        .drop("stretch")
    )

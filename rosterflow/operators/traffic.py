"""Topic traffic metrics: message volume, message sizes and username counts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterflow.functions.times import utc_date
from rosterflow.operators.messages import decode_messages

DAILY_SKETCHES_SCHEMA = "msg_date DATE, deliveries BIGINT, sketch BINARY"

# 2**14 registers: 8 KiB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def build_daily_username_sketches(deliveries_df: DataFrame) -> DataFrame:
    """Count deliveries and build a HyperLogLog sketch of their usernames for each UTC day."""
    # Hash the usernames because the sketch ignores empty strings.
    username_hash = F.when(F.isnotnull("username"), F.xxhash64("username"))
    return (
        decode_messages(deliveries_df, ["username"])
        .groupBy(utc_date("msg_time").alias("msg_date"))
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg(username_hash, _SKETCH_BITS).alias("sketch"),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple reads of a topic into one row per day, keeping the highest delivery count."""
    return sketches.groupBy("msg_date").agg(
        F.max("deliveries").alias("deliveries"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def estimate_distinct_usernames(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct usernames from one sketch per day."""
    date_window = Window.orderBy(F.unix_date("msg_date"))

    def estimate_distinct(window: WindowSpec) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return sketches.select(
        "msg_date",
        "deliveries",
        F.hll_sketch_estimate("sketch").alias("day_usernames"),
        estimate_distinct(date_window.rangeBetween(-6, 0)).alias("week_usernames"),
        estimate_distinct(date_window).alias("total_usernames"),
    )


def summarize_message_sizes(deliveries_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of value sizes, per topic and UTC day."""
    size_bytes = F.octet_length("msg_value")
    percentiles = F.percentile_approx(
        size_bytes, [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        deliveries_df.where(F.isnotnull("msg_value"))
        .groupBy("topic", utc_date("msg_time").alias("msg_date"))
        .agg(
            F.count("*").alias("deliveries"),
            percentiles[0].alias("p50_bytes"),
            percentiles[1].alias("p90_bytes"),
            percentiles[2].alias("p99_bytes"),
            F.max(size_bytes).alias("max_bytes"),
        )
    )


def find_frequent_usernames(
    deliveries_df: DataFrame, inverse_support: int = 500
) -> DataFrame:
    """Find usernames that account for at least ``1 / inverse_support`` of the deliveries with a username.

    Counts are exact. A sketch would need a second pass to confirm its candidates, and parsing
    the messages again costs more than shuffling each task's partial counts.
    """
    counts_df = (
        decode_messages(deliveries_df, ["username"])
        .where(F.isnotnull("username"))
        .rollup("username")
        .agg(F.count("*").alias("deliveries"))
    )
    # At most inverse_support usernames can reach the threshold, and the rollup's total is the top row.
    return (
        counts_df.orderBy(F.desc("deliveries"))
        .limit(inverse_support + 1)
        .withColumn("total_deliveries", F.max("deliveries").over(Window.partitionBy()))
        .where(
            F.isnotnull("username")
            & (F.col("deliveries") * inverse_support >= F.col("total_deliveries"))
        )
    )

"""Tests that skew handling distributes hot keys across partitions without changing results."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterflow.operators import sequences
from rosterflow.operators.quantiles import exact_percentiles
from rosterflow.operators.sequences import Sequences
from rosterflow.operators.skew import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    build_hot_key_predicate,
    join_salted,
    narrowed_to,
)
from tests.support import collect_multiset, make_df

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with half its rows on key 0. Disable AQE coalescing so per-partition row counts show skew."""
    configure(HOT_KEY_ROWS_SETTING, 500)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id % 97) AS key",
        "id * 1000 - 50000 AS place",
        "if(id % 5 = 0, NULL, hash(id) % 1000) AS amount",
    )


def max_partition_rows(df):
    return max(
        collect_multiset(
            df.select(F.spark_partition_id(), F.hash("*")).toArrow().select([0])
        ).values()
    )


def test_hot_key_predicate_matches_only_frequent_keys(skewed):
    assert set(
        collect_multiset(
            skewed.where(build_hot_key_predicate(skewed, ["key"])).select("key")
        )
    ) == {(0,)}
    assert build_hot_key_predicate(skewed, ["place"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(60).selectExpr("id % 50 AS key", "id AS found")
    salted_df = join_salted(skewed, lookup_df, ["key"], how)
    assert collect_multiset(salted_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )
    assert max_partition_rows(salted_df) < NUM_ROWS / 6


@pytest.mark.parametrize("batch_rows", [0, 10, 50_000])
def test_prefilters_table_by_batch_keys_for_any_batch_size(
    spark, configure, batch_rows
):
    configure(BROADCAST_ROWS_SETTING, 0)
    batch_df = spark.range(batch_rows).selectExpr("int(id) AS id")
    filtered_df = narrowed_to(spark.range(200_000), batch_df, "id")
    assert filtered_df.where(f"id < {batch_rows}").count() == batch_rows
    assert filtered_df.count() <= 1.001 * batch_rows


@pytest.mark.parametrize("build", [Sequences.of, Sequences.by_offset])
def test_sequence_functions_match_native_window_functions(skewed, build):
    annotated = build(skewed, ["key"], ["place"]).annotate(
        total=sequences.sum_before("amount"),
        highest=sequences.max_before("amount"),
        lowest=sequences.min_after("amount"),
        before=sequences.lag_value(F.struct("amount")),
        after=sequences.lead_value("place"),
    )
    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.coalesce(F.sum("amount").over(preceding_window), F.lit(0)),
        F.max("amount").over(preceding_window),
        F.min("amount").over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.lag("amount").over(window),
        F.lead("place").over(window),
    )
    assert collect_multiset(
        annotated.rows.withColumn("before", F.col("before.amount"))
    ) == collect_multiset(expected_df)
    assert max_partition_rows(annotated.rows) < NUM_ROWS / 6


def test_duplicate_rows_are_split_across_partitions(skewed):
    duplicates_df = skewed.selectExpr("key", "key AS place")
    numbered_df = (
        Sequences.of(duplicates_df, ["key"], ["place"])
        .annotate(number=sequences.sum_before(F.lit(1)))
        .rows
    )
    assert len(collect_multiset(numbered_df)) == NUM_ROWS
    assert max_partition_rows(numbered_df) < NUM_ROWS / 6


def test_exact_percentiles_match_nearest_rank_reference(spark):
    rng = random.Random(6)
    groups = {
        "one": [5],
        "tied": [7] * 20,
        "narrow": [rng.randrange(-30, 30) for _ in range(200)],
        "wide": [rng.randrange(-(10**9), 10**9) for _ in range(333)],
    }
    rows = [{"name": name, "x": x} for name, values in groups.items() for x in values]
    percentiles = {"low": 1, "middle": 50, "high": 95, "top": 100}
    actual_df = exact_percentiles(
        make_df(spark, "name STRING, x BIGINT", rows), ["name"], "x", percentiles
    )

    def compute_expected_percentiles(values):
        return [
            sorted(values)[math.ceil(p * len(values) / 100) - 1]
            for p in percentiles.values()
        ]

    assert set(collect_multiset(actual_df)) == {
        (name, len(values), *compute_expected_percentiles(values))
        for name, values in groups.items()
    }

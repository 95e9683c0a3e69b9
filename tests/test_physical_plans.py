"""Tests for physical plan properties that affect performance at scale."""

from datetime import timedelta

import pytest

from rosterflow import schemas
from rosterflow.jobs.email_lookup import EmailLookup
from rosterflow.operators.skew import (
    BROADCAST_ROWS_SETTING,
    join_small,
    repartition_if_small,
)
from rosterflow.plans.catalog import PLANS
from rosterflow.sources.feed import Feed
from rosterflow.sources.folders import MergeOnReadTable
from rosterflow.streaming.history import get_related_history
from tests.support import (
    timestamp_at,
    collect_multiset,
    make_df,
    append_feed_file,
    make_message,
    make_user,
)


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 1000)

    def get_physical_plan(df_or_query) -> str:
        df_or_query.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def plan_of(spark, test_data, explain):
    return lambda name: explain(PLANS[name](spark, str(test_data / "sf0.001")))


@pytest.mark.parametrize(
    "name", ["flatten_profiles", "flatten_all_results", "encode_messages"]
)
def test_json_is_parsed_once_without_shuffle_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("parseJson(") + plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["topic_offset_gaps", "late_messages", "consumer_lag"])
def test_offset_reports_prune_message_value_column(plan_of, name):
    plan = plan_of(name)
    assert "msg_offset:bigint" in plan and "msg_value" not in plan


def test_users_view_prunes_columns_and_partially_deduplicates_before_shuffle(
    table, explain
):
    plan = explain(table.read().where("id = 'x'").select("email"))
    assert plan.index("Exchange") < plan.index("Partial")
    assert "EqualTo(id,x)" in plan and "picture" not in plan


def test_starting_offsets_are_pushed_down_to_file_scan(spark, tmp_path, explain):
    append_feed_file(
        tmp_path,
        "topic_messages",
        [
            make_message(offset, None, msg_partition=partition)
            for partition in range(-1, 6)
            for offset in range(10)
        ],
    )
    starting_offsets = {0: 3, 2: 9, 3: 2**40, 4: 0}
    writer = (
        Feed(spark, str(tmp_path))
        .topic()
        .stream(starting_offsets)
        .writeStream.trigger(availableNow=True)
    )
    query = writer.start(f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress")
    query.awaitTermination()
    assert (
        "GreaterThanOrEqual(msg_offset,9)"
        in explain(query).partition("PushedFilters")[2]
    )
    actual_df = spark.read.parquet(f"{tmp_path}/out").select(
        "msg_partition", "msg_offset"
    )
    assert set(collect_multiset(actual_df)) == {
        (partition, offset)
        for partition in range(-1, 6)
        for offset in range(10)
        if offset >= starting_offsets.get(partition, 0)
    }


def test_history_lookup_avoids_shuffling_unrelated_keys_and_times(
    spark, tmp_path, explain, as_if_large
):
    def make_events_df(pairs):
        rows = [
            {
                "digest": digest,
                "time": timestamp_at(seconds),
                "day": timestamp_at(seconds).date(),
            }
            for digest, seconds in pairs
        ]
        return make_df(spark, history.schema, rows)

    history = MergeOnReadTable(
        spark,
        str(tmp_path),
        "digest INT, time TIMESTAMP, day DATE",
        lambda df: df,
        ("day",),
    )
    history.append(
        make_events_df(
            (digest, 300 * slot) for digest in range(5) for slot in range(-400, 400)
        )
    )
    related_df = get_related_history(
        history, make_events_df([(1, 3000), (2, 30_000)]), "time", timedelta(minutes=5)
    )
    expected = {
        (digest, timestamp_at(seconds + delta))
        for digest, seconds in [(1, 3000), (2, 30_000)]
        for delta in (-300, 0, 300)
    }
    assert set(collect_multiset(related_df.select("digest", "time"))) == expected
    assert all("day=2025-03-08" in file for file in related_df.inputFiles())
    plan = explain(related_df)
    assert "GreaterThanOrEqual(time," in plan and "SortMergeJoin" not in plan


def test_email_filter_is_pushed_down_to_lookup_scan(spark, tmp_path, explain):
    lookup = EmailLookup(spark, str(tmp_path))
    lookup.build(make_df(spark, schemas.STORED_USERS_SCHEMA, [make_user(1)]))
    assert "EqualTo(email_key,x)" in explain(lookup.read().where("email_key = 'x'"))


@pytest.mark.parametrize(
    ("megabytes", "is_shuffled"), [(0.1, False), (4, True), (100, False)]
)
def test_repartition_if_small_skips_tiny_and_large_inputs(
    spark, explain, megabytes, is_shuffled
):
    df = spark.range(int(megabytes * 1024**2 / 8))
    assert ("Exchange" in explain(repartition_if_small(df))) == is_shuffled


@pytest.mark.parametrize(("side_rows", "is_broadcast"), [(10, True), (11, False)])
def test_join_small_broadcasts_only_within_row_limit(
    spark, configure, explain, side_rows, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_ROWS_SETTING, 10)
    plan = explain(join_small(spark.range(100), spark.range(side_rows), ["id"], "left"))
    assert ("Broadcast" in plan) == is_broadcast

"""Tests that each plan matches its reference SQL on typical, edge-case and empty input."""

import json
import random
import uuid

import pytest
from pyspark.sql import functions as F

from rosterflow.plans import (
    consumer_sql,
    producer_sql,
    streams_sql,
    table_sql,
    topic_sql,
    users_sql,
)
from rosterflow.plans.catalog import PLANS
from rosterflow.plans.workspace import Workspace
from rosterflow.streaming.runner import StreamRun
from tests.awkward_feed import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    make_body,
    collect_dicts,
    append_feed_file,
    make_message,
    make_response,
    result,
    run_sql,
    make_user,
    user_id,
    write_feed,
)

SQL_BY_PLAN = {
    name: getattr(module, name.upper())
    for module in (
        producer_sql,
        consumer_sql,
        table_sql,
        topic_sql,
        streams_sql,
        users_sql,
    )
    for name in PLANS
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def awkward_feed(spark, tmp_path_factory):
    return write_feed(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_feed(spark, tmp_path_factory):
    return write_feed(tmp_path_factory.mktemp("empty"))


class ReplayingRun(StreamRun):
    """Deliver every micro-batch twice to simulate a restart after a failure between write and commit."""

    def each_batch(self, stream, write):
        super().each_batch(
            stream, lambda *batch_args: [write(*batch_args), write(*batch_args)]
        )

    def each_update(self, aggregated_df, write):
        super().each_update(aggregated_df, lambda df: write(df.unionAll(df)))


def test_reconciliation_writes_mismatched_profiles(spark, awkward_feed, tmp_path):
    summary_df = PLANS["reconcile_topic_table"](spark, awkward_feed, str(tmp_path))
    differences_df = Workspace(spark, str(tmp_path)).snapshots("differences").read()
    totals_df = differences_df.groupBy("status").agg(
        F.count("*"), F.sum("messages"), F.sum("stored_rows")
    )
    assert collect_multiset(totals_df) == collect_multiset(
        summary_df.where("status != 'equal'")
    )


def test_merge_identities_writes_identity_mapping(spark, awkward_feed, tmp_path):
    PLANS["merge_identities"](spark, awkward_feed, str(tmp_path))
    mapping_df = Workspace(spark, str(tmp_path)).snapshots("identities").read()
    assert_matches_sql(mapping_df, awkward_feed, users_sql.RESOLVE_IDENTITIES)


def test_first_result_json_matches_reference_sql(spark, awkward_feed):
    def parse_results(rows):
        return {row["response_id"]: json.loads(row["result"]) for row in rows}

    expected = run_sql(awkward_feed, producer_sql.FIRST_RESULT_VALUES).to_pylist()
    assert parse_results(
        collect_dicts(PLANS["first_result"](spark, awkward_feed))
    ) == parse_results(expected)


def test_ingest_reads_topic_partitions_added_between_runs(spark, tmp_path):
    feed_dir = write_feed(
        tmp_path,
        topic_messages=[make_message(1, None)],
        api_responses=[make_response(1, make_body(result()))],
    )
    assert (
        PLANS["ingest_live_topic_dry_run"](spark, feed_dir, f"{tmp_path}/out").count()
        == 2
    )
    append_feed_file(
        tmp_path,
        "topic_messages",
        [make_message(1, None, msg_partition=partition) for partition in (1, 2)],
    )
    assert (
        PLANS["ingest_live_topic_dry_run"](spark, feed_dir, f"{tmp_path}/out").count()
        == 4
    )


def test_bulk_load_rejects_non_uuid_ids(spark, tmp_path):
    users = [
        make_user(1),
        make_user(2) | {"id": user_id(2).upper()},
        make_user(3) | {"id": "3"},
    ]
    outcomes_df = PLANS["load_external_users_table_dry_run"](
        spark, write_feed(tmp_path, stored_users=users)
    )
    assert dict(outcomes_df.select("id", "outcome").collect()) == {
        user_id(1): "loaded",
        user_id(2): "loaded",
        "3": "malformed_id",
    }

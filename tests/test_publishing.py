"""Tests for the records the producer writes to the topic and the quarantine table."""

from datetime import date, timedelta

import pytest

from rosterflow import schemas
from rosterflow.jobs import publish
from rosterflow.operators.messages import deduplicate_messages
from rosterflow.sources.feed import Feed
from rosterflow.sources.topics import ParquetTopic
from rosterflow.streaming.producer import produce, produce_until_deadline
from rosterflow.streaming.runner import StreamRun
from tests.support import (
    timestamp_at,
    collect_multiset,
    make_body,
    make_df,
    append_feed_file,
    make_message,
    make_profile,
    make_response,
    result,
)

VALID_BODY = make_body(result())


@pytest.fixture
def topic(spark, tmp_path):
    return ParquetTopic(spark, str(tmp_path / "topic")).create()


@pytest.fixture
def quarantine(spark, tmp_path):
    return publish.open_quarantine(spark, str(tmp_path / "quarantine"))


def test_each_run_publishes_only_new_responses(spark, tmp_path, topic, quarantine):
    def run_and_count():
        produce(
            Feed(spark, str(tmp_path)).response_stream(),
            topic,
            quarantine,
            StreamRun(f"{tmp_path}/run"),
        )
        return topic.read().where("msg_key IS NULL").count()

    append_feed_file(
        tmp_path,
        "api_responses",
        [make_response(1, VALID_BODY), make_response(2, "oops")],
    )
    assert run_and_count() == 1
    assert run_and_count() == 1
    append_feed_file(tmp_path, "api_responses", [make_response(3, VALID_BODY)])
    assert run_and_count() == 2
    assert collect_multiset(
        quarantine.read().select("response_id", "reason", "body")
    ) == {(2, "invalid_json", "oops"): 1}


def test_runs_shorter_than_one_batch_process_backlog_exactly_once(
    spark, tmp_path, topic, quarantine
):
    for response_id in range(3):
        landing_dir = append_feed_file(
            tmp_path,
            "api_responses",
            [
                make_response(response_id, VALID_BODY),
                make_response(10 + response_id, "oops"),
            ],
        ).parent
    counts_per_run = []
    for _ in range(4):
        batch_count = produce_until_deadline(
            spark, str(landing_dir), topic, quarantine, f"{tmp_path}/run", 0.001, 1
        )
        counts_per_run.append((batch_count, topic.read().count()))
    assert counts_per_run == [(1, 1), (1, 2), (1, 3), (0, 3)]
    assert collect_multiset(topic.read().select("msg_offset")) == {
        (0,): 1,
        (1,): 1,
        (2,): 1,
    }
    assert quarantine.appended().count() == 3 and not spark.streams.active


def test_republished_messages_do_not_collide_with_each_other_or_new_partitions(
    spark, topic
):
    topic.publish(make_df(spark, schemas.MESSAGES_SCHEMA, [make_message(0, None)]))
    for response_count in (1, 2):
        responses_df = make_df(
            spark,
            schemas.RESPONSES_SCHEMA,
            [
                make_response(response_id, VALID_BODY)
                for response_id in range(response_count)
            ],
        )
        publish.republish_missing(responses_df, topic.read(), topic)
    topic.publish(
        make_df(
            spark,
            schemas.MESSAGES_SCHEMA,
            [make_message(0, None, msg_partition=partition) for partition in (1, 2)],
        )
    )
    assert deduplicate_messages(topic.read()).count() == 5


def test_only_responses_within_run_window_are_published(spark, topic, quarantine):
    runs_df = make_df(
        spark,
        schemas.PRODUCER_RUNS_SCHEMA,
        [{"run_id": 1, "run_date": date.min, "started_at": timestamp_at(0)}],
    )
    rows = [
        make_response(response_id, VALID_BODY, seconds)
        for response_id, seconds in enumerate([-0.001, 0, 5, 5.001])
    ]
    rows += [make_response(4, "oops", 1), make_response(5, VALID_BODY, 1, run=2)]
    responses_df = make_df(spark, schemas.RESPONSES_SCHEMA, rows)
    run_summary_df = publish.publish_runs(
        responses_df, runs_df, topic, quarantine, timedelta(seconds=5)
    )
    assert collect_multiset(run_summary_df.drop("run_date")) == {(1, 5, 2, 1, 2): 1}
    assert collect_multiset(topic.read().select("msg_offset")) == {(1,): 1, (2,): 1}
    assert collect_multiset(quarantine.read().select("response_id")) == {(4,): 1}


def test_republish_adds_only_missing_copies_and_is_idempotent(spark, topic):
    copy_count = 25_000
    responses_df = make_df(
        spark,
        schemas.RESPONSES_SCHEMA,
        [make_response(response_id, VALID_BODY) for response_id in range(copy_count)],
    )
    topic.publish(
        make_df(
            spark,
            schemas.MESSAGES_SCHEMA,
            [make_message(7, make_profile(postcode=40213))] * 2,
        )
    )
    report_df = publish.republish_missing(responses_df, topic.read(), topic)
    assert collect_multiset(report_df.select("fetched", "on_topic", "republished")) == {
        (copy_count, 1, copy_count - 1): 1
    }
    assert publish.republish_missing(responses_df, topic.read(), topic).isEmpty()
    assert deduplicate_messages(topic.read()).count() == copy_count

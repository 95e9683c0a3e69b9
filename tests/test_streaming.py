"""Step-by-step tests for streaming restarts, file expiry and late-arriving data."""

import json
import os
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from rosterflow import schemas
from rosterflow.jobs.load import open_rejected_writes
from rosterflow.scratch import materialize
from rosterflow.sources.feed import Feed
from rosterflow.streaming import accounts, archive, monitors, resends
from rosterflow.streaming.confirmations import DeliveryConfirmations
from rosterflow.streaming.drill import consume_with_crash_recovery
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
    make_user,
    user_id,
    write,
    write_feed,
)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, write_feed(tmp_path))


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "progress"))


@pytest.fixture
def deliver(tmp_path):
    return lambda *messages: append_feed_file(
        tmp_path, "topic_messages", list(messages)
    )


def test_crash_recovery_replays_writes_without_duplicating_users(
    spark, feed, table, run, deliver
):
    deliver(make_message(1, make_profile()), make_message(2, make_profile()))
    consume_with_crash_recovery(feed.topic(), table, run)
    assert spark.table(f"{table.namespace}.{table.table}_versions").count() == 4
    assert table.read().count() == 2


def test_skips_file_that_expires_before_read(feed, run, deliver):
    files = [deliver(make_message(offset, make_profile())) for offset in range(3)]
    for mtime, file in enumerate(files):
        os.utime(file, (mtime, mtime))
    processed_offsets = []

    def process_batch(batch_df, _):
        files[1].unlink(missing_ok=True)
        processed_offsets.extend(row.msg_offset for row in batch_df.collect())

    run.each_batch(replace(feed.topic(), bytes_per_batch=1).stream(), process_batch)
    assert processed_offsets == [0, 2]


def test_follow_mode_completes_in_flight_batch(feed, run, deliver):
    deliver(make_message(1, make_profile()))
    deliver(make_message(2, make_profile()))
    stream_df = replace(feed.topic(), bytes_per_batch=1).stream()
    timed_run = replace(run, follow=True, seconds=0.001)
    processed_rows = []
    for _ in range(3):
        timed_run.each_batch(
            stream_df,
            lambda batch_df, _: (
                time.sleep(1),
                processed_rows.extend(batch_df.collect()),
            ),
        )
    assert sorted(row.msg_offset for row in processed_rows) == [1, 2]


def test_batch_failure_propagates_after_deadline(feed, run, deliver):
    deliver(make_message(1, make_profile()))
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        replace(run, seconds=0.001).each_batch(feed.topic().stream(), lambda *_: 1 / 0)


def test_missing_response_file_fails_query(feed, run, tmp_path):
    file = append_feed_file(tmp_path, "api_responses", [make_response(1, None)])
    with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
        run.each_batch(
            feed.response_stream(),
            lambda batch_df, _: (file.unlink(), batch_df.collect()),
        )


def test_scratch_data_is_cleaned_up_after_batch(feed, run, deliver, shared_folder):
    deliver(make_message(1, make_profile()))
    run.each_batch(feed.topic().stream(), lambda batch_df, _: materialize(batch_df))
    assert not list(shared_folder.iterdir())


def test_batch_reads_only_matching_email_buckets(
    spark, feed, run, deliver, tmp_path, monkeypatch
):
    scanned_row_counts = []
    monkeypatch.setattr(
        accounts,
        "narrowed_to",
        lambda known_df, *_: scanned_row_counts.append(known_df.count()) or known_df,
    )
    users_df = make_df(
        spark,
        schemas.STORED_USERS_SCHEMA,
        [make_user(n, email=f"{n}@example.com") for n in range(200)],
    )
    deliver(
        make_message(1, make_profile(email="7@EXAMPLE.com")),
        make_message(2, make_profile(email="new@example.com")),
    )
    flagged_sign_ups = accounts.open_flagged_sign_ups(spark, f"{tmp_path}/marked")
    accounts.flag_returning_users(
        feed.topic(), users_df, flagged_sign_ups, run, users_per_bucket=10
    )
    assert collect_multiset(
        flagged_sign_ups.read().select("stored_matches", "first_stored_id")
    ) == {(1, user_id(7)): 1, (0, None): 1}
    assert sum(scanned_row_counts) < 50


def test_late_message_merges_two_bursts(spark, feed, run, deliver, tmp_path):
    activity = monitors.open_activity(spark, str(tmp_path / "activity"))

    def ingest_and_collect_bursts(*messages):
        deliver(*messages)
        monitors.monitor_activity(feed.topic(), activity, run)
        return set(
            collect_multiset(
                monitors.sessionize_bursts(activity.read()).select(
                    "first_time", "deliveries"
                )
            )
        )

    assert ingest_and_collect_bursts(
        make_message(1, b"", 0), make_message(2, b"", 240)
    ) == {(timestamp_at(0), 1), (timestamp_at(240), 1)}
    assert ingest_and_collect_bursts(make_message(3, b"", 120)) == {
        (timestamp_at(0), 3)
    }


def test_late_original_retracts_previously_emitted_duplicate(
    spark, feed, run, deliver, tmp_path
):
    deduplicated_messages = resends.open_deduplicated_messages(
        spark, str(tmp_path / "originals")
    )

    def ingest_and_deduplicate(*messages):
        deliver(*messages)
        resends.drop_resends(feed.topic(), deduplicated_messages, run)
        return set(
            collect_multiset(
                deduplicated_messages.read().select("msg_offset", "msg_value")
            )
        )

    assert ingest_and_deduplicate(
        make_message(1, b"x", 1), make_message(2, b"x", 500)
    ) == {(1, b"x")}
    assert ingest_and_deduplicate(
        make_message(3, b"x", 1100), make_message(4, b"x", 1701)
    ) == {(1, b"x"), (4, b"x")}
    assert ingest_and_deduplicate(
        make_message(5, b"x", -599), make_message(1, b"x", 1)
    ) == {(5, b"x"), (4, b"x")}


def test_confirmation_updates_to_earliest_match_in_window(
    spark, feed, run, deliver, tmp_path
):
    confirmations = DeliveryConfirmations(spark, str(tmp_path / "confirmations"))
    append_feed_file(
        tmp_path, "api_responses", [make_response(1, make_body(result()), -100)]
    )

    def ingest_and_collect_confirmations(*messages):
        deliver(*messages)
        confirmations.follow(feed.response_stream(), feed.topic(), run)
        return collect_multiset(
            confirmations.read().select("confirmed", "confirmed_at")
        )

    assert ingest_and_collect_confirmations(
        make_message(1, make_profile(), -101), make_message(2, make_profile(), 201)
    ) == {(False, None): 1}
    assert ingest_and_collect_confirmations(make_message(3, make_profile(), 200)) == {
        (True, timestamp_at(200)): 1
    }
    assert ingest_and_collect_confirmations(make_message(4, make_profile(), -100)) == {
        (True, timestamp_at(-100)): 1
    }

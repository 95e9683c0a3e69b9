"""Tests for the users table, keyed by ID, and the batch jobs that write to it."""

import shutil
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rosterflow import schemas
from rosterflow.jobs import load, upkeep
from rosterflow.jobs.email_lookup import EmailLookup
from rosterflow.sources.folders import SnapshotTable
from rosterflow.sources.topics import ParquetTopic
from tests.support import (
    BLANK_PROFILE,
    timestamp_at,
    collect_multiset,
    collect_dicts,
    make_df,
    make_message,
    make_profile,
    make_user,
    user_id,
    write,
)


def make_stored_users(spark, *rows):
    return make_df(spark, schemas.STORED_USERS_SCHEMA, list(rows))


def writes(spark, *rows):
    return make_df(spark, schemas.USER_WRITES_SCHEMA, list(rows))


@pytest.fixture
def topic(spark, tmp_path):
    parquet_topic = ParquetTopic(spark, str(tmp_path / "topic"))
    parquet_topic.publish(
        make_df(
            spark,
            schemas.MESSAGES_SCHEMA,
            [make_message(n, make_profile(phone=str(n)), n) for n in range(10)],
        )
    )
    return parquet_topic


def test_sql_query_returns_one_row_per_id(spark, table):
    def count_rows():
        return spark.sql(f"SELECT count(*) FROM {table.name}").first()[0]

    assert count_rows() == 0
    table.upsert(make_stored_users(spark, make_user(1), make_user(1, 5), make_user(2)))
    table.create()
    assert count_rows() == 2


def test_create_rejects_existing_name_with_different_location(table, tmp_path):
    with pytest.raises(ValueError, match="already in the catalog"):
        replace(table, location=str(tmp_path / "elsewhere")).create()


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, table):
    table.upsert(make_stored_users(spark, make_user(1)), batch="first")
    (success_marker,) = Path(table.location).rglob("_SUCCESS")
    uncommitted_dir = success_marker.parents[2] / "second" / "attempt"
    make_stored_users(spark, make_user(2)).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    table.create()
    assert table.count() == table.read().count() == spark.table(table.name).count() == 1
    table.upsert(make_stored_users(spark, make_user(3)), batch="second")
    assert {row.id for row in spark.table(table.name).collect()} == {
        user_id(1),
        user_id(3),
    }


def test_superseded_directories_are_not_read_after_compaction(spark, table):
    table.upsert(make_stored_users(spark, make_user(1), make_user(2)), batch="first")
    table.upsert(make_stored_users(spark, make_user(1, 5, email=None)))
    rows_before = collect_multiset(table.read())
    superseded_dirs = table.compact()
    table.upsert(make_stored_users(spark, make_user(9)), batch="first")
    assert (
        len(superseded_dirs) == 2
        and spark.table(f"{table.namespace}.{table.table}_versions").count() == 2
    )
    for directory in superseded_dirs:
        shutil.rmtree(directory.removeprefix("file:"))
    assert (
        collect_multiset(table.read())
        == collect_multiset(spark.table(table.name))
        == rows_before
    )
    table.upsert(make_stored_users(spark, make_user(1, 1), make_user(3)))
    assert table.count() == 3 and table.read().where("email IS NULL").count() == 1


def test_upsert_resolves_columns_by_name(spark, table):
    table.upsert(writes(spark, write(1, user_id(1), 0) | {"nickname": "zo"}))
    assert collect_dicts(table.read().select(*schemas.PROFILE_FIELDS)) == [
        make_profile()
    ]
    assert "nickname" not in table.read().columns


def test_unversioned_upsert_overwrites_row_and_nulls_omitted_columns(spark, table):
    table.upsert(make_stored_users(spark, make_user(1)))
    table.upsert(
        make_df(
            spark,
            "id STRING, email STRING",
            [{"id": user_id(1), "email": "new@example.com"}],
        )
    )
    assert collect_dicts(table.read().select(*BLANK_PROFILE)) == [
        BLANK_PROFILE | {"email": "new@example.com"}
    ]


def test_null_id_fails_entire_upsert(spark, table):
    with pytest.raises(PySparkException, match="A user needs an id"):
        table.upsert(
            make_stored_users(spark, make_user(1), make_user(2) | {"id": None})
        )
    assert table.read().count() == 0


def test_rejected_writes_are_recorded_once(spark, table, tmp_path):
    batch_df = writes(
        spark,
        write(1, None, 0),
        write(2, f"{user_id(1)}\n", 0),
        write(3, user_id(1).upper(), 0),
    )
    rejected_writes = load.open_rejected_writes(spark, str(tmp_path / "refusals"))
    for _ in range(2):
        load.apply_writes(batch_df, table, rejected_writes)
    assert collect_multiset(table.read().select("id")) == {(user_id(1),): 1}
    assert collect_multiset(rejected_writes.read().select("write_id", "reason")) == {
        (1, "missing_id"): 1,
        (2, "malformed_id"): 1,
    }


def test_added_column_persists_after_reregistration_and_compaction(
    spark, table, tmp_path
):
    table.upsert(make_stored_users(spark, make_user(1), make_user(2)))
    table.add_column("locale")
    table.add_column("locale")
    table.upsert(
        make_df(spark, "id STRING, locale STRING", [{"id": user_id(2), "locale": "nl"}])
    )
    reopened = replace(table, namespace=f"{table.namespace}_again")
    reopened.create()
    compacted = replace(reopened, table="compacted")
    upkeep.copy_current_rows(reopened, compacted)
    assert spark.read.parquet(f"{table.location}/compacted/[0-9a-f]*/*").count() == 2
    compacted.upsert(make_stored_users(spark, make_user(2, 60)))
    assert collect_multiset(compacted.read().select("id", "locale")) == {
        (user_id(1), None): 1,
        (user_id(2), "nl"): 1,
    }
    assert ("locale", 13, "string", False, 1) in collect_multiset(
        upkeep.describe_table(compacted)
    )


def test_backfill_rejects_naive_datetimes(table, topic):
    with pytest.raises(ValueError, match="time zone"):
        load.backfill(topic, table, datetime(2025, 3, 1), timestamp_at(0))


def test_merge_by_username_is_idempotent(spark, table, topic):
    table.upsert(
        make_stored_users(spark, make_user(1, -5), make_user(2, -1), make_user(3, -1))
    )
    topic.publish(
        make_df(
            spark,
            schemas.MESSAGES_SCHEMA,
            [make_message(50, make_profile(username="new"))],
        )
    )
    load.merge_by_username(topic.read(), table)
    first_merge_rows = collect_multiset(table.read())
    load.merge_by_username(topic.read(), table)
    assert (
        collect_multiset(table.read()) == first_merge_rows
        and len(first_merge_rows) == 4
    )
    assert collect_multiset(table.read().where("phone = '9'").select("id")) == {
        (user_id(2),): 1
    }


def test_purge_duplicates_records_removals_and_is_idempotent(spark, tmp_path):
    cleaned = SnapshotTable(spark, f"{tmp_path}/cleaned")
    removals = SnapshotTable(spark, f"{tmp_path}/removed")
    users_df = make_stored_users(
        spark,
        make_user(1, 9),
        make_user(2),
        make_user(3),
        make_user(4, **BLANK_PROFILE),
        make_user(5, email=""),
    )
    upkeep.purge_duplicates(users_df, cleaned, removals)
    assert set(collect_multiset(removals.read())) == {
        (user_id(1), "copy"),
        (user_id(3), "copy"),
        (user_id(4), "blank"),
    }
    rerun_df = upkeep.purge_duplicates(cleaned.read(), cleaned, removals)
    assert set(collect_multiset(rerun_df.select("id", "copies_removed"))) == {
        (user_id(2), 0),
        (user_id(5), 0),
    }
    assert removals.read().count() == 0


def test_export_replaces_previous_snapshot(spark, tmp_path):
    export = SnapshotTable(spark, str(tmp_path))
    upkeep.export_users(
        make_stored_users(
            spark, make_user(1, registered_date="2001-02-03T04:05:06.007Z")
        ),
        export,
    )
    upkeep.export_users(
        make_stored_users(spark, make_user(2), make_user(3, registered_date="soon")),
        export,
    )
    assert set(collect_multiset(export.read().select("id", "registered_year"))) == {
        (user_id(2), 2024),
        (user_id(3), None),
    }
    assert len(list(max(tmp_path.iterdir()).glob("registered_year=*"))) == 2


def test_email_lookup_handles_out_of_order_writes(spark, tmp_path):
    lookup = EmailLookup(spark, str(tmp_path))
    target_id = user_id(1)
    lookup.build(make_stored_users(spark, make_user(1, email="a@example.com")))
    steps = [
        (write(1, target_id, 10, email=" B@example.com"), ["b@example.com"]),
        (write(2, target_id, 30, email=None), []),
        (write(3, target_id, 20, email="late@example.com"), []),
        (write(4, target_id, 30, email="a@example.com"), ["a@example.com"]),
        (write(1, target_id, 10, email=" B@example.com"), ["a@example.com"]),
    ]
    for row, expected in steps:
        lookup.update(writes(spark, row))
        assert [entry.email_key for entry in lookup.read().collect()] == expected

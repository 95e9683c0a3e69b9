"""Tests for erasing personal data from the users table and the archive. All users and messages are synthetic."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterflow import schemas
from rosterflow.cli import main
from rosterflow.jobs.erasure import erase_people, list_stored_emails
from rosterflow.sources import users
from rosterflow.sources.topics import ParquetTopic
from rosterflow.streaming.archive import open_archive, archive_topic
from rosterflow.streaming.runner import StreamRun
from tests.support import (
    collect_multiset,
    make_df,
    append_feed_file,
    make_message,
    make_profile,
    make_user,
    user_id,
)

EXPECTED_REMAINING_ROWS = {
    ("users", user_id(2), "new@example.com"): 1,
    ("users", user_id(3), None): 1,
    ("archive", "0:2", "new@example.com"): 1,
    ("archive", "0:3", None): 1,
    ("archive", "0:4", "none"): 1,
}


@pytest.fixture
def requests(spark):
    emails = [" Gone@example.com", "gone@example.com", "none", None]
    return make_df(spark, "email STRING", [{"email": email} for email in emails])


@pytest.fixture
def archive(spark, table, tmp_path):
    """Populate the users table and the archive. User 1 matches the erasure request only in a superseded version."""
    for rows in (
        [
            make_user(1, email="GONE@example.com "),
            make_user(2, email="old@example.com"),
        ],
        [
            make_user(1, 5, email="new@example.com", username="gone"),
            make_user(2, 5, email="new@example.com"),
        ],
        [make_user(3, email=None)],
    ):
        table.upsert(make_df(spark, schemas.STORED_USERS_SCHEMA, rows))
    message_to_erase = make_message(1, make_profile(email="gone@Example.com"))
    other_messages = [
        make_message(2, make_profile(email="new@example.com")),
        make_message(3, b"{"),
        make_message(4, make_profile(email="none"), -1),
    ]
    topic = ParquetTopic(
        spark,
        str(
            append_feed_file(
                tmp_path,
                "topic_messages",
                [message_to_erase, message_to_erase, *other_messages],
            ).parent
        ),
    )
    archive = open_archive(spark, str(tmp_path / "the archive"))
    archive_topic(topic, archive, StreamRun(str(tmp_path / "progress")))
    return archive


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def list_stored_files(table, archive) -> set[Path]:
    return {
        file
        for store_path in (table.location, archive.path)
        for file in Path(store_path).rglob("*.parquet")
    }


def test_deleting_replaced_paths_completes_erasure(requests, table, archive):
    replaced_paths = erase_people(requests, table, archive)
    files_after_first_run = list_stored_files(table, archive)
    assert len(replaced_paths) == 3
    assert (
        erase_people(requests, table, archive) == replaced_paths
        and list_stored_files(table, archive) == files_after_first_run
    )
    for path in map(local, replaced_paths):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    assert not any(
        "gone" in str(pq.read_table(file).to_pylist()).lower()
        for file in list_stored_files(table, archive)
    )
    assert (
        collect_multiset(list_stored_emails(table, archive)) == EXPECTED_REMAINING_ROWS
    )
    assert table.replaced_paths() == archive.replaced_paths() == []


def test_erase_command_completes_interrupted_run(
    requests, table, archive, tmp_path, monkeypatch, capsys
):
    def raise_storage_error(*_):
        raise OSError("The store is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(users, "mark_replaced", raise_storage_error)
        erase_people(requests, table, archive)
    requests.write.parquet(str(tmp_path / "requests"))
    store_args = [
        "--archive",
        archive.path,
        "--table-dir",
        table.location,
        "--namespace",
        table.namespace,
    ]
    main(["erase", "--requests", str(tmp_path / "requests"), *store_args])
    assert len(capsys.readouterr().out.splitlines()) == 3
    assert (
        collect_multiset(list_stored_emails(table, archive)) == EXPECTED_REMAINING_ROWS
    )

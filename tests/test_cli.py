"""End-to-end tests for the CLI commands."""

import uuid

import pytest

from rosterflow.cli import main
from rosterflow.plans.catalog import PLANS
from tests.support import (
    make_body,
    append_feed_file,
    make_message,
    make_profile,
    make_response,
    result,
    user_id,
    write,
    write_feed,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands {0} to a temp directory and {1} to table options, and returns stdout."""
    table_args = f"--table-dir {tmp_path}/tables --namespace test_{uuid.uuid4().hex}"

    def run_command(command: str) -> str:
        main(command.format(tmp_path, table_args).split())
        return capsys.readouterr().out

    return run_command


def test_ingests_responses_into_table(run, tmp_path):
    source_args = "--responses {0}/api_responses.parquet --quarantine {0}/failed --topic-dir {0}/topic"
    append_feed_file(
        tmp_path,
        "api_responses",
        [make_response(1, make_body(result())), make_response(2, None)],
    )
    assert run("count {1}") == "0\n"
    run(f"flow {source_args} {{1}} --progress {{0}}/progress")
    assert run("count {1}") == "1\n"

    append_feed_file(tmp_path, "api_responses", [make_response(3, make_body(result()))])
    run(f"publish {source_args}")
    run(f"produce {source_args} --progress {{0}}/progress/producer")
    run(
        "consume --topic-dir {0}/topic {1} --progress {0}/progress/consumer --extra-field locale"
    )
    assert run("count {1}") == "2\n"
    assert "locale" in run("describe {1}")


def test_loads_and_compacts_table(run, tmp_path):
    messages = [
        make_message(1, None, -1),
        make_message(2, None, 0),
        make_message(3, make_profile(), 86_400),
    ]
    write_feed(
        tmp_path,
        topic_messages=messages,
        user_writes=[write(1, user_id(1), 0), write(2, "x", 0)],
    )
    topic_args = " --topic-dir {0}/topic_messages.parquet"
    run("backfill {1} --start 2025-03-08 --end 2025-03-09" + topic_args)
    run("consume-strictly {1} --progress {0}/a --dead-letters {0}/dead" + topic_args)
    run(
        "upsert --writes {0}/user_writes.parquet {1} --refusals {0}/refused --progress {0}/b"
    )
    run("compact {1} --into smaller")
    assert run("count {1} --table smaller") == "3\n"
    assert len(run("compact {1}").splitlines()) == 3
    run("redrive {1} --dead-letters {0}/dead")
    assert run("count {1}") == "3\n"


def test_time_limited_run_respects_batch_size(run, tmp_path):
    for offset in range(2):
        append_feed_file(tmp_path, "topic_messages", [make_message(offset, None)])
    run(
        "consume --topic-dir {0}/topic_messages.parquet {1} --progress {0}/progress --seconds 0.001 --batch-bytes 1"
    )
    assert run("count {1}") == "1\n"


def test_gaps_reports_only_lost_messages_in_archived_topic(run, tmp_path):
    append_feed_file(
        tmp_path,
        "api_responses",
        [
            make_response(1, make_body(result())),
            make_response(2, None),
            make_response(3, make_body(result())),
        ],
    )
    append_feed_file(
        tmp_path, "topic_messages", [make_message(1, None), make_message(5, None)]
    )
    topic_args = " --topic-dir {0}/topic_messages.parquet"
    run(
        "publish --responses {0}/api_responses.parquet --quarantine {0}/failed"
        + topic_args
    )
    run("archive --archive {0}/archive --progress {0}/progress" + topic_args)
    output_lines = run("gaps --topic-dir {0}/archive").replace(" ", "").splitlines()
    assert [line for line in output_lines if "users_created" in line] == [
        "|users_created|0|2|4|3|"
    ]


def test_lands_and_scans_responses(run, tmp_path):
    append_feed_file(
        tmp_path,
        "api_responses",
        [make_response(1, make_body(result(), result())), make_response(2, "oops")],
    )
    for _ in range(2):
        run(
            "land --responses {0}/api_responses.parquet --lines {0}/lines --progress {0}/progress"
        )
    assert "|2025-03-08|2|1|1|1|2|" in run("scan --lines {0}/lines").replace(" ", "")


def test_run_prints_or_writes_plan_result(spark, run, tmp_path):
    write_feed(tmp_path, topic_messages=[make_message(1, None), make_message(5, None)])
    assert "gap_start" in run("run topic_offset_gaps --data {0}")
    run("run stream_archive_topic --data {0} --out {0}/out --result {0}/result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
    assert (tmp_path / "out" / "archive" / "msg_date=2025-03-08").is_dir()


def test_help_lists_all_plans(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert PLANS.keys() <= set(capsys.readouterr().out.split())

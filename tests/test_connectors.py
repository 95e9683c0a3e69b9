"""Tests for the data and options passed to the Kafka and Cassandra connectors. No live services are required."""

import itertools
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from rosterflow import schemas
from rosterflow.cli import main
from rosterflow.sources.topics import KafkaTopic
from rosterflow.sources.users import CassandraUsersTable
from tests.support import (
    timestamp_at,
    make_body,
    collect_dicts,
    make_df,
    make_message,
    make_profile,
    read,
    make_response,
    result,
    user_id,
    write,
    write_feed,
)

KAFKA_RECORDS_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
SAMPLE_RECORD = {
    "value": b'{"email": "a"}',
    "topic": "sign_ups",
    "partition": 2,
    "offset": 9,
    "timestamp": timestamp_at(0),
}


@pytest.fixture
def intercept(monkeypatch):
    """Return a helper that stubs a reader's or writer's terminal method and captures its format and options."""
    captured_options = {}

    def patch_builder(builder_cls, method_name, stub):
        monkeypatch.setattr(
            builder_cls,
            "format",
            lambda self, name: captured_options.update(format=name) or self,
        )
        monkeypatch.setattr(
            builder_cls,
            "option",
            lambda self, key, value: captured_options.update({key: value}) or self,
        )
        monkeypatch.setattr(
            builder_cls,
            "options",
            lambda self, **options: captured_options.update(options) or self,
        )
        monkeypatch.setattr(builder_cls, method_name, stub)
        return captured_options

    return patch_builder


@pytest.fixture
def topic(spark):
    return KafkaTopic(
        spark,
        "broker.example:9092",
        "sign_ups",
        options={"kafka.security.protocol": "SSL"},
    )


def test_kafka_batch_read_matches_messages_schema(spark, topic, intercept):
    intercept(
        DataFrameReader,
        "load",
        lambda _: make_df(spark, KAFKA_RECORDS_SCHEMA, [SAMPLE_RECORD]),
    )
    assert topic.read().dtypes == make_df(spark, schemas.MESSAGES_SCHEMA, []).dtypes


def test_kafka_publish_sends_only_key_and_value(spark, topic, intercept):
    written_rows = []
    captured_options = intercept(
        DataFrameWriter,
        "save",
        lambda writer: written_rows.extend(collect_dicts(writer._df)),
    )
    topic.publish(make_df(spark, schemas.MESSAGES_SCHEMA, [make_message(5, b"{}")]))
    assert written_rows == [{"key": None, "value": b"{}"}]
    assert {
        "format": "kafka",
        "topic": "sign_ups",
        "kafka.acks": "all",
    }.items() <= captured_options.items()


def test_cassandra_upsert_writes_all_columns_with_version_as_writetime(
    spark, intercept, monkeypatch
):
    table_schema = schemas.string_columns_ddl(["id", *schemas.STORED_FIELDS])
    monkeypatch.setattr(
        CassandraUsersTable, "read", lambda _: make_df(spark, table_schema, [])
    )
    written_rows = []
    captured_options = intercept(
        DataFrameWriter,
        "save",
        lambda writer: written_rows.extend(collect_dicts(writer._df)),
    )
    CassandraUsersTable(spark, "db.example").upsert(
        make_df(spark, schemas.USER_WRITES_SCHEMA, [write(1, user_id(1), 0)])
    )
    assert written_rows == [
        {
            "id": user_id(1),
            **make_profile(),
            captured_options["writetime"]: timestamp_at(0).timestamp() * 1e6,
        }
    ]
    assert (captured_options["keyspace"], captured_options["table"]) == (
        "spark_streams",
        "created_users",
    )
    assert captured_options["spark.cassandra.connection.host"] == "db.example"


def test_cassandra_upsert_deduplicates_writes_with_tied_versions(
    spark, intercept, monkeypatch
):
    monkeypatch.setattr(
        CassandraUsersTable,
        "read",
        lambda _: make_df(spark, "id STRING, email STRING", []),
    )
    written_rows = []
    intercept(
        DataFrameWriter,
        "save",
        lambda writer: written_rows.extend(collect_dicts(writer._df)),
    )
    writes = [
        write(1, user_id(1), 0, email="z"),
        write(2, user_id(1), 0, email="a"),
        write(3, user_id(1), -1),
    ]
    CassandraUsersTable(spark, "db.example").upsert(
        make_df(spark, schemas.USER_WRITES_SCHEMA, writes)
    )
    assert [row["email"] for row in written_rows] == ["a"]


def test_live_ingest_cli_writes_to_kafka_and_cassandra(
    spark, tmp_path, intercept, monkeypatch
):
    feed_dir = write_feed(
        tmp_path,
        topic_messages=[make_message(1, None)],
        api_responses=[make_response(1, make_body(result()))],
    )
    (tmp_path / "records").mkdir()
    records_stream = spark.readStream.schema(KAFKA_RECORDS_SCHEMA).parquet(
        f"{tmp_path}/records"
    )
    offsets = itertools.count()
    statements = []
    stored_rows = []

    def fake_save(writer):
        rows = collect_dicts(writer._df)
        if captured_options["format"] == "kafka":
            kafka_records = [
                SAMPLE_RECORD | row | {"offset": next(offsets)} for row in rows
            ]
            make_df(spark, KAFKA_RECORDS_SCHEMA, kafka_records).write.mode(
                "append"
            ).parquet(f"{tmp_path}/records")
        else:
            stored_rows.extend(rows)

    intercept(DataStreamReader, "load", lambda _: records_stream)
    captured_options = intercept(DataFrameWriter, "save", fake_save)
    fake_session = SimpleNamespace(execute=statements.append, close=lambda: None)
    monkeypatch.setattr(CassandraUsersTable, "_open_session", lambda _: fake_session)
    table_schema = schemas.string_columns_ddl(["id", *schemas.STORED_FIELDS])
    monkeypatch.setattr(
        CassandraUsersTable, "read", lambda _: make_df(spark, table_schema, stored_rows)
    )
    service_args = "--brokers broker.example:9092 --cassandra db.example --topic sign_ups --namespace crm --table people"
    main(f"run ingest_live_topic --data {feed_dir} {service_args}".split())

    assert [row["email"] for row in stored_rows].count("zoe@example.com") == 1 and len(
        stored_rows
    ) == 2
    assert (captured_options["kafka.bootstrap.servers"], captured_options["topic"]) == (
        "broker.example:9092",
        "sign_ups",
    )
    assert (
        captured_options["spark.cassandra.connection.host"],
        captured_options["keyspace"],
        captured_options["table"],
    ) == ("db.example", "crm", "people")
    assert statements[0].startswith(
        'CREATE KEYSPACE IF NOT EXISTS "crm" WITH replication'
    )
    assert statements[1].startswith(
        'CREATE TABLE IF NOT EXISTS "crm"."people" (id uuid PRIMARY KEY, first_name text'
    )


def test_live_ingest_cli_requires_service_arguments(tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "ingest_live_topic", "--data", str(tmp_path)])


def test_keyspace_uses_configured_replication_factor(spark):
    assert (
        "'replication_factor': 3"
        in CassandraUsersTable(spark, "db.example", replicas=3).create_statements()[0]
    )

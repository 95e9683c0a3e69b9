"""Test data builders and result comparison helpers. All personal data is synthetic."""

import json
import random
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow import schemas

TABLE_SCHEMAS = {
    "api_responses": schemas.RESPONSES_SCHEMA,
    "producer_runs": schemas.PRODUCER_RUNS_SCHEMA,
    "topic_messages": schemas.MESSAGES_SCHEMA,
    "consumer_reads": schemas.CONSUMER_READS_SCHEMA,
    "stored_users": schemas.STORED_USERS_SCHEMA,
    "user_writes": schemas.USER_WRITES_SCHEMA,
    "reviewed_pairs": schemas.LABELLED_PAIRS_SCHEMA,
}

MIDNIGHT = datetime(2025, 3, 8, tzinfo=UTC)
BLANK_PROFILE = dict.fromkeys(schemas.PROFILE_FIELDS)


def timestamp_at(seconds: float) -> datetime:
    """Return a timestamp relative to UTC midnight, so small offsets can cross a date boundary."""
    return MIDNIGHT + timedelta(seconds=seconds)


def user_id(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_profile(**overrides) -> dict:
    """Build the flattened profile corresponding to ``result()``."""
    return {
        "first_name": "Zoë",
        "last_name": "Marsh",
        "gender": "female",
        "address": "12  Mill Road Easton,  North, Norland",
        "postcode": "40213",
        "email": "zoe@example.com",
        "username": "zoe12",
        "dob": "1990-04-05T00:00:00.000Z",
        "registered_date": "2024-01-01T00:00:07.179Z",
        "phone": "555-0112",
        "picture": "https://example.com/12.jpg",
    } | overrides


def result(**overrides) -> dict:
    """Build a nested profile in the API response format."""
    return {
        "gender": "female",
        "name": {"first": "Zoë", "last": "Marsh"},
        "location": {
            "street": {"number": 12, "name": "Mill Road"},
            "city": "Easton",
            "state": "North",
            "country": "Norland",
            "postcode": 40213,
        },
        "email": "zoe@example.com",
        "login": {"username": "zoe12"},
        "dob": {"date": "1990-04-05T00:00:00.000Z"},
        "registered": {"date": "2024-01-01T00:00:07.179Z"},
        "phone": "555-0112",
        "picture": {"medium": "https://example.com/12.jpg"},
    } | overrides


def make_body(*results) -> str:
    return json.dumps({"results": list(results)})


def make_response(
    number: int, body: str | None, seconds: float = 0, run: int = 1
) -> dict:
    return {
        "response_id": number,
        "run_id": run,
        "requested_at": timestamp_at(seconds),
        "body": body,
    }


def make_message(
    offset: int, value: dict | bytes | None, seconds: float = 0, **overrides
) -> dict:
    return {
        "topic": schemas.DEFAULT_TOPIC,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "msg_time": timestamp_at(seconds),
    } | overrides


def read(
    number: int,
    from_offset: int,
    until_offset: int,
    commit_seconds: float | None,
    **overrides,
) -> dict:
    return {
        "read_id": number,
        "consumer": "users_sink",
        "topic": schemas.DEFAULT_TOPIC,
        "msg_partition": 0,
        "from_offset": from_offset,
        "until_offset": until_offset,
        "started_at": MIDNIGHT,
        "committed_at": (
            None if commit_seconds is None else timestamp_at(commit_seconds)
        ),
    } | overrides


def make_user(number: int, seconds: float = 0, **overrides) -> dict:
    return {"id": user_id(number), "written_at": timestamp_at(seconds)} | make_profile(
        **overrides
    )


def write(number: int, target_id: str | None, seconds: float, **overrides) -> dict:
    return {
        "write_id": number,
        "id": target_id,
        "written_at": timestamp_at(seconds),
    } | make_profile(**overrides)


def make_corrupted_copies(document: bytes, count: int) -> list[bytes]:
    """Return copies of a JSON document, each deliberately corrupted with one or two random edits."""
    rng = random.Random(0)
    fragments = [
        b"",
        b"\xe9",
        b"\n",
        b" ",
        b"null",
        b'","',
        *(bytes([byte]) for byte in b'"{}[],:\\0-.'),
    ]

    def corrupt(payload: bytes) -> bytes:
        pos = rng.randrange(len(payload) + 1)
        return (
            payload[:pos]
            + rng.choice(fragments)
            + payload[pos + rng.choice([0, 1, 9]) :]
        )

    return [corrupt(rng.choice([document, corrupt(document)])) for _ in range(count)]


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from row dicts, filling missing keys with nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_feed_file(folder: Path, table_name: str, rows: list[dict]) -> Path:
    """Append rows to a feed table as a new Parquet file and return its path."""
    path = folder / f"{table_name}.parquet" / f"part-{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table_name], rows), path)
    return path


def write_feed(folder: Path, **tables: list[dict]) -> str:
    """Write all feed tables to ``folder``. Omitted tables are written with no rows."""
    for table_name in TABLE_SCHEMAS:
        append_feed_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the feed tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def collect_multiset(table: DataFrame | pa.Table) -> Counter:
    """Collect all rows as a multiset of tuples."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return Counter(zip(*(column.to_pylist() for column in columns)))


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    expected_table = run_sql(folder, sql)
    assert df.columns == expected_table.column_names
    actual = collect_multiset(df)
    expected = collect_multiset(expected_table)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"

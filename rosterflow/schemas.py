"""Names and schema definitions shared across the pipeline."""

from collections.abc import Iterable

# Default topic, namespace and table names. Jobs can override them.
DEFAULT_TOPIC = "users_created"
DEFAULT_NAMESPACE = "spark_streams"
DEFAULT_TABLE = "created_users"

# Profile fields, in the order they appear in a message.
PROFILE_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "address",
    "postcode",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
)

# The same fields in users table order. All are strings and dob is in a different position,
# so a positional write would silently swap columns. Always resolve columns by name.
STORED_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "address",
    "postcode",
    "dob",
    "email",
    "username",
    "registered_date",
    "phone",
    "picture",
)

# Columns that uniquely identify a message. Rows with the same position are duplicate deliveries.
POSITION = ("topic", "msg_partition", "msg_offset")

# Partitions of a file-backed topic in which this library's writers assign their own offsets.
# Brokers never assign negative partitions. Offsets in these are unique but not consecutive.
PRODUCER_PARTITION = -1
REPAIR_PARTITION = -2


def string_columns_ddl(columns: Iterable[str]) -> str:
    """Return DDL that declares each column as STRING."""
    return ", ".join(f"{quoted(column)} STRING" for column in columns)


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


RESPONSES_SCHEMA = (
    "response_id BIGINT, run_id BIGINT, requested_at TIMESTAMP, "
    "elapsed_ms INT, http_status INT, body STRING"
)
PRODUCER_RUNS_SCHEMA = (
    "run_id BIGINT, run_type STRING, run_date DATE, started_at TIMESTAMP"
)
MESSAGES_SCHEMA = (
    "topic STRING, msg_partition INT, msg_offset BIGINT, "
    "msg_key BINARY, msg_value BINARY, msg_time TIMESTAMP"
)
CONSUMER_READS_SCHEMA = (
    "read_id BIGINT, consumer STRING, topic STRING, msg_partition INT, "
    "from_offset BIGINT, until_offset BIGINT, started_at TIMESTAMP, committed_at TIMESTAMP"
)
STORED_USERS_SCHEMA = (
    f"id STRING, {string_columns_ddl(STORED_FIELDS)}, written_at TIMESTAMP"
)
USER_WRITES_SCHEMA = (
    "write_id BIGINT, written_at TIMESTAMP, id STRING, "
    f"{string_columns_ddl(PROFILE_FIELDS)}, nickname STRING"
)
LABELLED_PAIRS_SCHEMA = (
    "pair_id BIGINT, left_id STRING, right_id STRING, same_person BOOLEAN"
)

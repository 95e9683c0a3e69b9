"""Serialize profiles to and from JSON messages. Both directions support batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import ascii_lower, matching_condition_names
from rosterflow.functions.variants import evaluate_once
from rosterflow.operators.skew import split_by_batch_keys, repartition_if_small
from rosterflow.schemas import POSITION, PROFILE_FIELDS, string_columns_ddl

# Single quotes, a bare NaN or Infinity, and text after the object are accepted.
JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "true"}

_CORRUPT_RECORD_COLUMN = "_unreadable"


def encode_profile(fields: Sequence[str] = PROFILE_FIELDS) -> Column:
    """Serialize the fields as a UTF-8 JSON object, preserving field order and nulls."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def message_text() -> Column:
    """Decode the message value as a string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col("msg_value").cast("string"))


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Add a string column per field and ``readable``, true if the value starts with a JSON object.

    No rows are dropped. Numbers, booleans and nested values are returned as JSON text. Missing
    keys are null, as are all fields of a malformed message. Extra keys are ignored.
    """
    parsed = F.from_json(
        F.col("msg_value").cast("string"),
        string_columns_ddl([*fields, _CORRUPT_RECORD_COLUMN]),
        {**JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    # Spark may return fields parsed before a syntax error. Discard these unreliable partial results.
    valid_record = F.when(
        F.isnull(f"_parsed.{_CORRUPT_RECORD_COLUMN}"), F.col("_parsed")
    )
    return (
        repartition_if_small(messages)
        .withColumn("_parsed", parsed)
        .withColumn("_whole", evaluate_once(valid_record))
        .select(*messages.columns, "_whole.*", F.isnotnull("_whole").alias("readable"))
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def decode_leniently(messages: DataFrame) -> DataFrame:
    """Add the profile fields, tolerating two format errors that ``decode_messages`` does not.

    Single-object arrays are unwrapped, and keys are matched ignoring ASCII case. If several keys
    match the same field, the last value is used.
    """
    text = F.col("msg_value").cast("string")
    field_map = F.when(
        F.col("readable"), F.from_json(text, "MAP<STRING, STRING>", JSON_OPTIONS)
    ).when(
        F.json_array_length(text) == 1,
        F.get(F.from_json(text, "ARRAY<MAP<STRING, STRING>>", JSON_OPTIONS), 0),
    )
    entries = F.transform(
        F.map_entries(field_map),
        lambda entry: entry.withField("key", ascii_lower(entry["key"])),
    )

    def get_last_value(name: str) -> Column:
        return F.try_element_at(
            F.filter("_entries", lambda entry: entry["key"] == name), F.lit(-1)
        )["value"]

    decoded = decode_messages(messages).select(
        *messages.columns, evaluate_once(entries).alias("_entries")
    )
    return decoded.withColumns(
        {name: get_last_value(name) for name in PROFILE_FIELDS}
    ).drop("_entries")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and check that every profile field is non-null.

    ``reason`` is null for a valid message, and otherwise empty, unreadable or incomplete.
    For incomplete messages, ``null_fields`` lists the null fields.
    """
    null_fields = matching_condition_names(
        {name: f"{name} IS NULL" for name in PROFILE_FIELDS}
    )
    reason = (
        F.when(F.isnull("msg_value") | (F.octet_length("msg_value") == 0), "empty")
        .when(~F.col("readable"), "unreadable")
        .when(F.isnotnull("null_fields"), "incomplete")
    )
    return (
        decode_messages(messages)
        .withColumn(
            "null_fields", F.when(F.col("readable") & (null_fields != ""), null_fields)
        )
        .withColumn("reason", reason)
    )


def to_user_rows(
    decoded: DataFrame, user_id: Column, fields: Sequence[str] = PROFILE_FIELDS
) -> DataFrame:
    """Convert decoded messages to rows for the users table.

    Rows are versioned by message timestamp, so a replay never overwrites a later correction.
    """
    return decoded.select(
        user_id.alias("id"),
        *fields,
        F.col("msg_time").alias("written_at"),
        "msg_partition",
        "msg_offset",
    )


def deduplicate_messages(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per message position, selecting only the given columns before the shuffle."""
    return deliveries.select(*POSITION, *columns).distinct()


def without_repeats(deliveries: DataFrame) -> DataFrame:
    """Deduplicate full rows, finding candidates by position first so that few payloads are shuffled."""
    keyed = deliveries.withColumn("_position", F.xxhash64(*POSITION))
    candidates, unique = split_by_batch_keys(
        keyed, keyed.groupBy("_position").count().where("count > 1"), "_position"
    )
    return candidates.distinct().union(unique).drop("_position")

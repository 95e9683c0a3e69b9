"""Tests for message encoding, decoding and ID generation. The corrupted payloads are synthetic."""

import hashlib
import json
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow import schemas
from rosterflow.functions.ids import position_id, random_id
from rosterflow.functions.profiles import profile_digest
from rosterflow.operators.messages import decode_messages, encode_profile
from tests.support import (
    BLANK_PROFILE,
    make_corrupted_copies,
    collect_dicts,
    make_df,
    make_message,
)

FLAT_PROFILE_SCHEMA = schemas.string_columns_ddl(schemas.PROFILE_FIELDS)

PARSEABLE_VALUES = {
    b"{}": {},
    b' \n{"email": "a"} and more': {"email": "a"},
    b"{'email': 'it\\'s'}": {"email": "it's"},
    b'{"Email": "a", "id": "b", "_unreadable": "c"}': {},
    b'{"email": "a", "email": "b", "phone": "c", "phone": null}': {"email": "b"},
    b'{"postcode": 40213, "phone": "007", "gender": ""}': {
        "postcode": "40213",
        "phone": "007",
        "gender": "",
    },
    b'{"phone": 123456789012345678901234567890}': {
        "phone": "123456789012345678901234567890"
    },
    b'{"email": "a", "n": NaN, "m": [Infinity, -Infinity]}': {"email": "a"},
    b'{"phone": 12345678901234567890.5, "dob": 1e400}': {
        "phone": "1.2345678901234567E19",
        "dob": '"Infinity"',
    },
    b'{"picture": true, "dob": 1.50}': {"picture": "true", "dob": "1.5"},
    b'{"address": { "z" : [1, null], "a" : "b c" }}': {
        "address": '{"z":[1,null],"a":"b c"}'
    },
    b'{"email": "caf\xe9s \\u00e9\\n"}': {"email": "caf�s é\n"},
}
UNPARSEABLE_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"a"',
    b'[{"email": "a"}]',
    b"hello",
    b"\xff\xfe",
]
UNPARSEABLE_VALUES += [
    b'{"email": "a", "phone": "1',
    b'{"email": "a"',
    b'{"email": "a",}',
]
UNPARSEABLE_VALUES += [b'{"email": "a", "phone": [{"b": 1 2}], "dob": "c"}']


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [
        make_message(offset, value)
        for offset, value in enumerate([*PARSEABLE_VALUES, *UNPARSEABLE_VALUES])
    ]
    return {
        row["msg_value"]: row
        for row in collect_dicts(
            decode_messages(make_df(spark, schemas.MESSAGES_SCHEMA, rows))
        )
    }


def test_messages_exceeding_spark_parser_limits_are_unreadable(spark):
    extra_values = [
        b"1" * 900,
        b"[" * 900 + b"]" * 900,
        b"1" * 1200,
        b"[" * 1100 + b"]" * 1100,
    ]
    rows = [
        make_message(offset, b'{"email": "a", "extra": %s}' % extra)
        for offset, extra in enumerate(extra_values)
    ]
    emails_df = decode_messages(make_df(spark, schemas.MESSAGES_SCHEMA, rows)).select(
        "msg_offset", "email"
    )
    assert dict(emails_df.collect()) == {0: "a", 1: "a", 2: None, 3: None}


@pytest.mark.parametrize("value", [*PARSEABLE_VALUES, *UNPARSEABLE_VALUES])
def test_decoding_sets_readable_flag_and_profile_fields(decoded, value):
    row = decoded[value]
    assert row["readable"] == (value in PARSEABLE_VALUES)
    assert {
        name: row[name] for name in BLANK_PROFILE
    } == BLANK_PROFILE | PARSEABLE_VALUES.get(value, {})


def test_corrupted_messages_are_never_partially_decoded(spark):
    valid_payload = b'{"gender":"a","x":{"y":[1]},"phone":[1,{"b":"c"}],"email":"d","postcode":12,"dob":null}'
    rows = [
        make_message(offset, value)
        for offset, value in enumerate(make_corrupted_copies(valid_payload, 5000))
    ]
    for row in collect_dicts(
        decode_messages(make_df(spark, schemas.MESSAGES_SCHEMA, rows))
    ):
        try:
            parsed = json.JSONDecoder().raw_decode(
                row["msg_value"].decode(errors="replace").lstrip()
            )[0]
        except ValueError:
            parsed = None
        assert row["readable"] == isinstance(parsed, dict)
        for name in BLANK_PROFILE:
            expected = parsed.get(name) if row["readable"] else None
            assert row[name] == expected or json.loads(row[name]) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys(BLANK_PROFILE, st.none() | st.text())),
        min_size=1,
        max_size=10,
    )
)
def test_profile_encode_decode_round_trip(spark, profiles):
    encoded_df = make_df(spark, FLAT_PROFILE_SCHEMA, profiles).select(
        encode_profile().alias("msg_value")
    )
    rows = collect_dicts(decode_messages(encoded_df))
    assert [{name: row[name] for name in BLANK_PROFILE} for row in rows] == profiles
    for row, profile in zip(rows, profiles):
        assert list(json.loads(row["msg_value"]).items()) == [
            (name, profile[name]) for name in BLANK_PROFILE
        ]


def test_digest_distinguishes_profiles_with_same_concatenated_fields(spark):
    name_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a|", "b"),
        ("a", "|b"),
        (None, None),
        ("", ""),
    ]
    rows = [
        BLANK_PROFILE | {"first_name": first, "last_name": last}
        for first, last in name_pairs * 2
    ]
    assert make_df(spark, FLAT_PROFILE_SCHEMA, rows).select(
        profile_digest()
    ).distinct().count() == len(name_pairs)


def test_position_ids_are_deterministic_per_topic_partition_and_offset(spark):
    positions = [("t", 1, 23), ("t", 12, 3), ("t:1", 2, 3), ("u", 1, 23), ("t", 1, 23)]
    rows = [
        make_message(offset, bytes([index]), topic=topic, msg_partition=partition)
        for index, (topic, partition, offset) in enumerate(positions)
    ]
    ids = (
        make_df(spark, schemas.MESSAGES_SCHEMA, rows)
        .select(position_id(), position_id("second"))
        .collect()
    )
    digest = hashlib.sha256(b"t:1:23").hexdigest()
    assert ids[0][0] == str(uuid.UUID(f"{digest[:12]}8{digest[13:16]}8{digest[17:32]}"))
    assert ids[0] == ids[4]
    assert len({id_str for row in ids for id_str in row}) == 8
    assert {uuid.UUID(id_str).version for row in ids for id_str in row} == {8}


def test_random_ids_are_distinct_lower_case_uuids(spark):
    ids = [id_str for (id_str,) in spark.range(2000).select(random_id()).collect()]
    assert len(set(ids)) == 2000
    assert all(id_str == str(uuid.UUID(id_str)) for id_str in ids)

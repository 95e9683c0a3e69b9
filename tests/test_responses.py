"""Tests for API response validation and flattening. The malformed bodies are synthetic."""

import json
from contextlib import nullcontext

import pytest

from rosterflow import schemas
from rosterflow.operators.layouts import summarize_response_paths
from rosterflow.operators.responses import (
    REQUIRED_PATHS,
    validate_responses,
    count_documents,
    flatten_profiles,
)
from rosterflow.sources.landing import land_responses, read_landed
from tests.support import (
    timestamp_at,
    collect_multiset,
    make_body,
    make_corrupted_copies,
    collect_dicts,
    make_df,
    make_profile,
    make_response,
    result,
)

VALID_BODY = make_body(result())
LOCATION = result()["location"]

VALID_CASES = {
    "plain": (VALID_BODY, make_profile()),
    "white space around": (f" \r\n\t{VALID_BODY}\n", make_profile()),
    "later results are ignored": (
        make_body(result(), None, result(phone="1")),
        make_profile(),
    ),
    "extra keys are ignored": (make_body(result(nat="NO", Email="x")), make_profile()),
    "null leaf": (make_body(result(email=None)), make_profile(email=None)),
    "null address pieces": (
        make_body(
            result(
                location=LOCATION
                | {"state": None, "street": {"number": None, "name": ""}}
            )
        ),
        make_profile(address="None   Easton,  None, Norland"),
    ),
    "leading zeros": (
        make_body(result(location=LOCATION | {"postcode": "007"})),
        make_profile(postcode="007"),
    ),
    "huge integer": (make_body(result(phone=10**30)), make_profile(phone=str(10**30))),
    "text is unchanged": (
        make_body(result(gender=' é "😀"\n\\ ')),
        make_profile(gender=' é "😀"\n\\ '),
    ),
    "last repeated leaf wins": (
        VALID_BODY.replace('"phone"', '"phone": "old", "phone"'),
        make_profile(),
    ),
    "last repeated parent wins": (
        VALID_BODY.replace('"results"', '"results": [], "results"'),
        make_profile(),
    ),
}

FAILURE_CASES = {
    "null": (None, "invalid_json", None),
    "empty": ("", "invalid_json", None),
    "cut off": (VALID_BODY[:-1], "invalid_json", None),
    "text after": (f"{VALID_BODY}<!-- cached -->", "invalid_json", None),
    "bracket after": (f"{VALID_BODY}]", "invalid_json", None),
    "second value after": (f"{VALID_BODY},0]", "invalid_json", None),
    "two documents": (VALID_BODY + VALID_BODY, "invalid_json", None),
    "single quotes": (VALID_BODY.replace('"', "'"), "invalid_json", None),
    "trailing comma": (VALID_BODY[:-1] + ",}", "invalid_json", None),
    "NaN": (make_body(result(extra=float("nan"))), "invalid_json", None),
    "raw line break in a string": (
        VALID_BODY.replace("Mill Road", "Mill\nRoad"),
        "invalid_json",
        None,
    ),
    "JSON null": ("null", "no_result", None),
    "array": (json.dumps([result()]), "no_result", None),
    "no results": ('{"Results": [1]}', "no_result", None),
    "empty results": (make_body(), "no_result", None),
    "results is an object": (
        json.dumps({"results": {"0": result()}}),
        "no_result",
        None,
    ),
    "null first result": (
        make_body(None, result()),
        "missing_field",
        ",".join(sorted(REQUIRED_PATHS)),
    ),
    "wrong case": (VALID_BODY.replace('"email"', '"Email"'), "missing_field", "email"),
    "null parent": (
        make_body(result(name=None, dob=[])),
        "missing_field",
        "dob.date,name.first,name.last",
    ),
    "parent is quoted JSON": (
        make_body(result(login='{"username": "x"}')),
        "missing_field",
        "login.username",
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    cases = VALID_CASES | FAILURE_CASES
    rows = [
        make_response(response_id, case[0])
        for response_id, case in enumerate(cases.values())
    ]
    validated_df = validate_responses(
        make_df(spark, schemas.RESPONSES_SCHEMA, rows)
    ).orderBy("response_id")
    return dict(zip(cases, collect_dicts(validated_df), strict=True))


@pytest.mark.parametrize("case", VALID_CASES)
def test_valid_response_flattens_to_profile(verdicts, case):
    row = verdicts[case]
    assert (row["reason"], row["missing_paths"]) == (None, None)
    assert {name: row[name] for name in schemas.PROFILE_FIELDS} == VALID_CASES[case][1]


@pytest.mark.parametrize("case", FAILURE_CASES)
def test_invalid_response_reports_reason_and_missing_paths(verdicts, case):
    assert (verdicts[case]["reason"], verdicts[case]["missing_paths"]) == FAILURE_CASES[
        case
    ][1:]


def test_json_validation_matches_python_on_corrupted_bodies(spark):
    bodies = [
        payload.decode(errors="replace")
        for payload in make_corrupted_copies(VALID_BODY.encode(), 5000)
    ]
    rows = [make_response(response_id, body) for response_id, body in enumerate(bodies)]
    for row in collect_dicts(
        validate_responses(make_df(spark, schemas.RESPONSES_SCHEMA, rows))
    ):
        with (
            pytest.raises(ValueError)
            if row["reason"] == "invalid_json"
            else nullcontext()
        ):
            json.loads(row["body"])


def test_landing_preserves_record_boundaries_for_empty_and_multiline_bodies(
    spark, tmp_path
):
    same_day_bodies = [
        None,
        "",
        "",
        json.dumps({"results": [None, 1]}, indent=1),
        "a\r\nb",
        "3",
        make_body(),
    ]
    rows = [
        make_response(response_id, body)
        for response_id, body in enumerate(same_day_bodies)
    ]
    rows += [
        make_response(8, VALID_BODY, seconds=-1),
        make_response(9, f"\ufeff{VALID_BODY}", seconds=86_400),
    ]
    land_responses(make_df(spark, schemas.RESPONSES_SCHEMA, rows), str(tmp_path))
    counts_df = count_documents(read_landed(spark, str(tmp_path)), by="landed_date")
    assert set(collect_multiset(counts_df)) == {
        (timestamp_at(-1).date(), 1, 1, 0, 1, 1),
        (timestamp_at(0).date(), 6, 3, 3, 1, 2),
        (timestamp_at(86_400).date(), 1, 0, 1, 0, 0),
    }


def test_path_summary_handles_deeply_nested_json(spark):
    nested = 1
    for _ in range(14):
        nested = {"k": nested}
    paths_df = summarize_response_paths(
        make_df(spark, schemas.RESPONSES_SCHEMA, [make_response(1, make_body(nested))])
    )
    expected = {
        ".".join("k" * depth): "object" if depth < 14 else "number"
        for depth in range(1, 15)
    }
    assert {row.json_path: row.json_type for row in paths_df.collect()} == expected


def test_integers_are_exact_up_to_spark_38_digit_precision(spark):
    bodies = [make_body(result(phone=int("1" * num_digits))) for num_digits in (38, 40)]
    profiles_df = flatten_profiles(
        make_df(
            spark,
            schemas.RESPONSES_SCHEMA,
            [make_response(n, body) for n, body in enumerate(bodies)],
        )
    )
    assert dict(profiles_df.select("response_id", "phone").collect()) == {
        0: "1" * 38,
        1: "1.1111111111111112E39",
    }

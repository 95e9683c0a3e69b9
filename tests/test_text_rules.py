"""Fuzz tests comparing address, email, date and ID rules with Python reference implementations on synthetic strings."""

import random
import string
from datetime import UTC, datetime

import pytest

from rosterflow import schemas
from rosterflow.functions.addresses import extract_country
from rosterflow.functions.ids import is_uuid
from rosterflow.functions.text import extract_digits, is_missing, normalize_key
from rosterflow.functions.times import parse_timestamp, utc_date
from rosterflow.operators.quality import find_rule_violations
from rosterflow.operators.reports import split_addresses
from tests.support import collect_multiset, collect_dicts, make_df, make_user, user_id

NUM_SAMPLES = 5000


def make_random_strings(tokens, max_tokens):
    rng = random.Random(11)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(max_tokens + 1)))
        for _ in range(NUM_SAMPLES)
    ]


def make_mutated_strings(originals, tokens):
    rng = random.Random(12)
    mutated = []
    for text in rng.choices(originals, k=NUM_SAMPLES):
        position = rng.randrange(len(text) + 1)
        mutated.append(
            text[:position]
            + rng.choice(tokens)
            + text[position + rng.choice([0, 1, 1, 1]) :]
        )
    return mutated


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates expressions on a `text` column and collects (text, result, ...) tuples."""

    def evaluate_expressions(samples, *expressions):
        df = make_df(spark, "text STRING", [{"text": text} for text in samples])
        return collect_multiset(df.select("text", *expressions))

    return evaluate_expressions


def null_if_missing(value):
    return None if value in ("", "None") else value


ADDRESSES = make_random_strings([" ", "  ", ",", ", ", ",  ", "None", "é😀", "\n"], 9)


def test_addresses_are_split_on_first_and_last_separators(spark):
    users_df = make_df(
        spark,
        schemas.STORED_USERS_SCHEMA,
        [{"id": text, "address": text} for text in ADDRESSES],
    )
    for address, *actual in collect_multiset(split_addresses(users_df)):
        number, number_sep, rest = address.partition("  ")
        street_city, region_sep, region = rest.rpartition(",  ")
        state, country_sep, country = region.rpartition(", ")
        if number_sep and region_sep and country_sep:
            assert actual == [
                True,
                null_if_missing(number),
                street_city,
                null_if_missing(state),
                null_if_missing(country),
            ]
        else:
            assert actual == [False, None, None, None, None]


def test_extracts_country_after_last_separator(evaluate):
    for address, country in evaluate(ADDRESSES, extract_country("text")):
        assert country == (
            null_if_missing(address.rpartition(", ")[2]) if ", " in address else None
        )


def test_text_functions_recognize_only_ascii_letters_digits_and_spaces(evaluate):
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    samples = make_random_strings(
        [*"AzÉİ7٣😀  \t\n\0", "\N{NO-BREAK SPACE}", "\N{KELVIN SIGN}"], 5
    )
    for text, key, digits, missing in evaluate(
        samples, normalize_key("text"), extract_digits("text"), is_missing("text")
    ):
        assert key == (text.strip(" ").translate(lowercase_map) or None)
        assert digits == "7" * text.count("7")
        assert missing == (key is None)


def test_email_validation_matches_reference(spark):
    def is_email(text):
        local_part, _, domain = text.partition("@")
        return (
            text.count("@") == 1
            and local_part
            and "." in domain
            and not set(text) & set(" \t\r\n")
        )

    emails = make_random_strings([*"aaé@@.. \t\r\n\f"], 6)
    users_df = make_df(
        spark,
        schemas.STORED_USERS_SCHEMA,
        [make_user(n, email=email) for n, email in enumerate(emails)],
    )
    assert {
        row["bad_value"]: row["rule"]
        for row in collect_dicts(find_rule_violations(users_df))
    } == {
        email: "bad_email" if email.strip(" ") else "missing"
        for email in emails
        if not is_email(email)
    }


def test_timestamp_parsing_matches_reference(evaluate, configure):
    def parse_expected_timestamp(text):
        try:
            parsed = datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")
        except ValueError:
            return None
        is_canonical = parsed.isoformat(timespec="milliseconds") + "Z" == text
        return (
            parsed.replace(tzinfo=UTC)
            if is_canonical and 1900 <= parsed.year <= 2099
            else None
        )

    configure("spark.sql.session.timeZone", "America/St_Johns")
    edge_cases = [
        "1900-01-01T00:00:00.000Z",
        "2099-12-31T23:59:59.999Z",
        "2000-02-29T20:50:50.007Z",
    ]
    samples = make_mutated_strings(
        [*edge_cases, "1900-02-28T23:00:00.000Z"], ["", *"0123456789 \nz+٣"]
    )
    for text, actual_timestamp, actual_date in evaluate(
        samples, parse_timestamp("text"), utc_date(parse_timestamp("text"))
    ):
        assert (actual_timestamp, actual_date) == (
            parse_expected_timestamp(text),
            actual_timestamp and actual_timestamp.date(),
        )


def test_uuid_validation_matches_reference(evaluate):
    for text, is_valid in evaluate(
        make_mutated_strings([user_id(1)], ["", *"0Ffg- \n{٣"]), is_uuid("text")
    ):
        groups = text.split("-")
        has_uuid_layout = [len(group) for group in groups] == [8, 4, 4, 4, 12]
        assert is_valid == (
            has_uuid_layout and set("".join(groups)) <= set(string.hexdigits)
        )

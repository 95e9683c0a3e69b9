"""A small feed of edge cases. All personal data and malformed payloads are synthetic."""

import json
import random
from datetime import date

from tests.support import (
    BLANK_PROFILE,
    timestamp_at,
    make_body,
    make_message,
    make_profile,
    read,
    make_response,
    result,
    make_user,
    user_id,
    write,
)


def make_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "api_responses": _make_responses(),
        "producer_runs": _make_runs(),
        "topic_messages": _make_messages(),
        "consumer_reads": _make_reads(),
        "stored_users": _make_users(),
        "user_writes": _writes(),
    }


def _make_responses() -> list[dict]:
    valid_body = make_body(result())
    deeply_nested = {
        "a": {"b": {"c": {"d": {"e": {"f": [1], "g": {}}}}}},
        "a.b": {"c": 1.5},
        "": {"": True},
    }
    bodies = [
        *(
            valid_body,
            valid_body,
            None,
            "",
            "<html>",
            valid_body[:-9],
            f"{valid_body} and more",
            "[]",
            "7",
            '{"error": "busy"}',
        ),
        *(
            '{"results": null}',
            '{"results": []}',
            '{"results": "none"}',
            json.dumps({"results": result()}),
        ),
        make_body(None, result()),
        make_body(result(email=None), result(phone="555-0199"), "text"),
        make_body(result(location=None)),
        make_body(result(name="Zoë Marsh")),
        make_body(result(login={"Username": "zoe12"})),
        make_body(
            result(location=result()["location"] | {"state": None, "postcode": "007"})
        ),
        make_body(result(name={"first": 'a "b"\n😀', "last": ""}, extra=deeply_nested)),
        json.dumps({"results": [result()]}, indent=2) + "\r\n",
    ]
    rng = random.Random(1)
    seconds = [
        -300.000001,
        -300,
        -0.000001,
        0,
        0,
        5,
        10,
        29.999999,
        30,
        60,
        60.000001,
        86_400,
    ]
    return [
        make_response(index, body, rng.choice(seconds), run=rng.choice([1, 1, 1, 2, 9]))
        | {"elapsed_ms": len(body) % 7 * 100 if body else None}
        for index, body in enumerate(bodies * 4 + [valid_body] * 20)
    ] + [make_response(999, valid_body, 4 * 86_400, run=4)]


def _make_runs() -> list[dict]:
    runs = [
        (1, "scheduled", 8, timestamp_at(0)),
        (2, "scheduled", 9, None),
        (3, "manual", 7, timestamp_at(-30)),
        (4, "manual", 12, timestamp_at(4 * 86_400)),
    ]
    return [
        {
            "run_id": run_id,
            "run_type": run_type,
            "run_date": date(2025, 3, day),
            "started_at": started_at,
        }
        for run_id, run_type, day, started_at in runs
    ]


def _make_messages() -> list[dict]:
    valid_payload = json.dumps(make_profile()).encode()
    values = [
        *(
            valid_payload,
            valid_payload,
            valid_payload,
            None,
            b"",
            b" ",
            b"{}",
            b"42",
            b"null",
            valid_payload[:-20],
            valid_payload + b" EOF}",
        ),
        b"[" + valid_payload + b"]",
        b"{'username': 'it\\'s', 'email': ' ZOE@example.com '}",
        b'{"username": "caf\xe9?", "email": "first", "email": null, "Email": 1}',
        make_profile(postcode=40213, id=user_id(1), locale="nl"),
        make_profile(
            username="", phone=["1", 2], picture=True, address={"city": "Easton"}
        ),
        make_profile(username="ZOE12", email=None),
        make_profile(username="old", email=""),
    ]
    rng = random.Random(2)
    seconds = [
        -600.000001,
        -600,
        -120,
        -0.000001,
        0,
        0,
        120,
        240.000001,
        300,
        840.000001,
        86_401,
        1_209_600,
    ]
    offsets = [*range(60, 200), *range(65_530, 65_540), 200_000, 2**32 + 63, 2**32 + 64]
    partitions = [
        ("users_created", 0, 0.98),
        ("users_created", 3, 0.3),
        ("other", 0, 0.1),
    ]
    rows = [
        make_message(
            offset,
            rng.choice(values),
            rng.choice(seconds),
            topic=topic,
            msg_partition=partition,
            msg_key=rng.choice([None, None, b"", b"zoe12"]),
        )
        for topic, partition, sample_rate in partitions
        for offset in offsets
        if rng.random() < sample_rate
    ]
    before_1970 = -2e9
    rows += [
        make_message(offset, valid_payload, before_1970, msg_partition=5)
        for offset in (0, 2**62, 2**63 - 2)
    ]
    rows += [
        make_message(offset, valid_payload, msg_partition=6)
        for offset in (-65, -64, -1)
    ]
    return rows + rng.sample(rows, 20) + [rows[0]] * 10


def _make_reads() -> list[dict]:
    rng = random.Random(3)
    boundary_offsets = [
        0,
        10,
        63,
        64,
        65,
        100,
        128,
        150,
        199,
        65_535,
        65_536,
        300_000,
        2**32 + 64,
        2**40,
    ]
    rows = [
        read(
            index,
            rng.choice(boundary_offsets),
            rng.choice(boundary_offsets),
            rng.choice([None, -5, 1, 1, 2.5, 900]),
            consumer=rng.choice(["users_sink", "mailer"]),
            msg_partition=rng.choice([0, 0, 7]),
        )
        for index in range(40)
    ]
    return rows + [
        read(40, 120, 130, 1000),
        read(41, 100, 110, 1000),
        read(42, 0, 5, 3, consumer="mailer", topic="other"),
        read(43, 0, 5, 3, consumer="mailer", topic="gone"),
        read(44, 60, 90, None, msg_partition=3),
        read(45, 0, 2**63 - 1, 7, msg_partition=5),
        read(46, -64, 2**63 - 1, 7, msg_partition=6),
    ]


def _make_users() -> list[dict]:
    addresses = [
        None,
        "",
        "nowhere",
        "a, b",
        "None  x y,  None, None",
        "  ,  , ",
        "1   a,  b,  c",
    ]
    addresses += ["1,  a, b", "1  a\nb,   c, d, all", "1  a,  b, c,  d", "x, unknown"]
    dates = [
        "1900-01-01T00:00:00.000Z",
        "2099-12-31T23:59:59.999Z",
        "1899-12-31T23:59:59.999Z",
    ]
    dates += [
        "2023-02-29T00:00:00.000Z",
        "2024-02-29T23:59:60.000Z",
        "2024-01-31T24:00:00.000Z",
    ]
    dates += [
        "2020-01-31T23:30:00.000Z",
        "2020-01-31T23:30:00.000Z\n",
        " 2020-01-31",
        "2020-01-31T23:30:00Z",
    ]
    emails = ["@a.b", "a@b", "a@@b.c", "a@.", "a b@c.d", "a@b.c\n", "  "]
    emails += [" ZOE@EXAMPLE.COM", "É@x.y", "é@x.y"]
    names = ["Marsch", "Mash", "MARSH", "Msrah", "Mar😀h", "Marshall", ""]
    overrides = [
        {},
        {},
        {},
        BLANK_PROFILE,
        BLANK_PROFILE,
        {"username": "old"},
        {"username": " ZOE12", "gender": " Female "},
    ]
    overrides += [{"address": address, "gender": ""} for address in addresses]
    overrides += [
        {"registered_date": date_str, "username": f"u{index}"}
        for index, date_str in enumerate(dates)
    ]
    overrides += [
        {"dob": date_str, "email": None, "phone": "12-34-56"} for date_str in dates
    ]
    overrides += [
        {"email": email, "phone": f"555 01{index // 2:02d}"}
        for index, email in enumerate(emails)
    ]
    overrides += [{"last_name": name} for name in names]
    rows = [
        make_user(index, -(index % 3), **override)
        for index, override in enumerate(overrides)
    ]
    return rows + [
        make_user(900, 2_000_000, username="old"),
        make_user(901) | {"id": "Not-A-UUID"},
    ]


def _writes() -> list[dict]:
    rng = random.Random(4)
    existing_id = user_id(0)
    target_ids = [existing_id] * 6 + [
        existing_id.upper(),
        user_id(1),
        user_id(3),
        user_id(500),
        user_id(500),
    ]
    target_ids += [
        None,
        "",
        f" {existing_id}",
        f"{existing_id}\n",
        f"{{{existing_id}}}",
        existing_id[:-1],
        "Not-A-UUID",
    ]
    overrides = [
        {},
        {},
        BLANK_PROFILE,
        {"email": None},
        {"email": " NEW@example.com"},
        {"phone": "", "dob": None},
    ]
    rows = [
        write(
            index,
            rng.choice(target_ids),
            rng.choice([-2, -1, 0, 0, 1, 2]),
            **rng.choice(overrides),
        )
        | {"nickname": "zo"}
        for index in range(90)
    ]
    return rows + rng.sample(rows, 25)

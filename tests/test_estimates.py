"""Tests for sketch error bounds and model accuracy on held-out data."""

import bisect
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.models.anomalies import detect_anomalies
from rosterflow.models.countries import infer_countries
from rosterflow.models.duplicates import score_pairs
from rosterflow.plans import learning, topic, topic_sql
from rosterflow.sources.feed import Feed
from tests.awkward_feed import make_edge_case_tables
from tests.support import (
    BLANK_PROFILE,
    collect_multiset,
    collect_dicts,
    make_df,
    make_message,
    make_profile,
    run_sql,
    make_user,
    user_id,
    write_feed,
)


@pytest.fixture(scope="module", params=["typical", "awkward"])
def folder(request, spark, test_data, tmp_path_factory):
    if request.param == "typical":
        return str(test_data / "sf0.1")
    rows = make_edge_case_tables()["topic_messages"]
    rows += [
        make_message(1, None, 5 * 86_400),
        make_message(2, make_profile(username=""), 30 * 86_400),
    ]
    return write_feed(tmp_path_factory.mktemp("awkward"), topic_messages=rows)


def test_approx_distinct_usernames_are_within_five_percent(spark, folder):
    daily_counts = run_sql(folder, topic_sql.EXACT_DISTINCT_USERNAMES).to_pylist()
    exact = {row.pop("msg_date"): row for row in daily_counts}
    estimated = {
        row.pop("msg_date"): row
        for row in collect_dicts(topic.approx_distinct_usernames(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for day, row in estimated.items():
        assert row["deliveries"] == exact[day]["deliveries"]
        assert row == pytest.approx(exact[day], rel=0.05)


def test_sketches_persist_after_messages_expire(spark, tmp_path):
    daily_messages = [
        make_message(day, make_profile(username=f"user{day}"), day * 86_400)
        for day in range(3)
    ]
    for retained_messages in (daily_messages[:2], daily_messages[1:]):
        feed_dir = write_feed(
            tmp_path / str(retained_messages[0]["msg_offset"]),
            topic_messages=retained_messages,
        )
        estimates_df = topic.approx_distinct_usernames(
            spark, feed_dir, str(tmp_path / "out")
        )
    assert set(
        collect_multiset(estimates_df.select("deliveries", "total_usernames"))
    ) == {(1, 1), (1, 2), (1, 3)}


def test_message_size_percentiles_are_within_half_percent_rank_error(spark, folder):
    groups = run_sql(folder, topic_sql.SORTED_MESSAGE_SIZES).to_pylist()
    exact = {(row["topic"], row["msg_date"]): row["sizes"] for row in groups}
    for row in collect_dicts(topic.approx_message_sizes(spark, folder)):
        sizes = exact.pop((row["topic"], row["msg_date"]))
        assert (row["deliveries"], row["max_bytes"]) == (len(sizes), sizes[-1])
        for quantile, size in (
            (0.5, row["p50_bytes"]),
            (0.9, row["p90_bytes"]),
            (0.99, row["p99_bytes"]),
        ):
            assert size in sizes
            assert bisect.bisect_right(sizes, size) >= math.floor(
                (quantile - 0.005) * len(sizes)
            )
            assert bisect.bisect_left(sizes, size) <= math.ceil(
                (quantile + 0.005) * len(sizes)
            )
    assert not exact


@pytest.fixture(scope="module")
def feed(spark, test_data):
    return Feed(spark, str(test_data / "sf0.01"))


@pytest.fixture(scope="module")
def pair_scores(spark, feed):
    return {
        row["pair_id"]: row
        for row in collect_dicts(learning.learn_duplicate_users(spark, feed.folder))
    }


def test_duplicate_model_accuracy_on_held_out_pairs(feed, pair_scores):
    labels = {
        row["pair_id"]: row["same_person"]
        for row in collect_dicts(feed.labelled_pairs())
    }
    assert pair_scores.keys() == labels.keys()
    assert all(
        row["held_out"] == (labels[pair_id] is None or pair_id % 5 == 0)
        for pair_id, row in pair_scores.items()
    )
    eval_pair_ids = [
        pair_id
        for pair_id, row in pair_scores.items()
        if row["held_out"] and labels[pair_id] is not None
    ]
    assert len(eval_pair_ids) >= 100
    assert sum(
        pair_scores[pair_id]["predicted_same"] != labels[pair_id]
        for pair_id in eval_pair_ids
    ) <= 0.06 * len(eval_pair_ids)


def test_scores_are_symmetric_and_independent_of_held_out_labels(feed, pair_scores):
    modified_pairs_df = feed.labelled_pairs().selectExpr(
        "pair_id",
        "right_id AS left_id",
        "left_id AS right_id",
        "if(pair_id % 5 = 0, NOT same_person, same_person) AS same_person",
    )
    scores = {
        row["pair_id"]: row["score"]
        for row in collect_dicts(score_pairs(modified_pairs_df, feed.stored_users()))
    }
    assert scores == pytest.approx(
        {pair_id: row["score"] for pair_id, row in pair_scores.items()}, abs=1e-9
    )


def test_duplicate_model_distinguishes_duplicates_from_relatives(spark, tmp_path):
    users, pairs = [make_user(9999, **BLANK_PROFILE)], []
    for family in range(60):
        family_fields = {
            "last_name": f"Name{family}" * (500 if family == 7 else 1),
            "phone": f"555-{family:04d}",
        }
        original, duplicate, relative = range(3 * family, 3 * family + 3)
        users += [
            make_user(original, **family_fields),
            make_user(
                duplicate,
                **family_fields
                | {"first_name": "Zoe", "email": " ZOE@example.com", "phone": None},
            ),
            make_user(
                relative,
                **family_fields,
                first_name="Liam😀",
                dob="1961-01-01",
                email="liam@example.org",
            ),
        ]
        pairs += [
            (original, duplicate, True),
            (relative, original, False),
            (original, 9999, False),
        ]
    rows = [
        {
            "pair_id": pair_id,
            "left_id": user_id(left),
            "right_id": user_id(right),
            "same_person": label,
        }
        for pair_id, (left, right, label) in enumerate(pairs)
    ]
    rows[1]["same_person"], rows[3]["same_person"] = True, None
    feed_dir = write_feed(tmp_path, stored_users=users, reviewed_pairs=rows)
    held_out = (
        learning.learn_duplicate_users(spark, feed_dir).where("held_out").collect()
    )
    assert len(held_out) == 37
    assert all(row.predicted_same == pairs[row.pair_id][2] for row in held_out)


@pytest.mark.parametrize("second_label", [True, False])
def test_pair_scores_are_neutral_with_insufficient_training_data(spark, second_label):
    users_df = make_df(
        spark,
        schemas.STORED_USERS_SCHEMA,
        [make_user(1, **BLANK_PROFILE), make_user(2, **BLANK_PROFILE)],
    )
    labelled_pairs = [
        (1, 2, True),
        (2, 2, second_label),
        (3, 2, None),
        (4, 9, False),
        (5, 2, False),
    ]
    rows = [
        {
            "pair_id": pair_id,
            "left_id": user_id(1),
            "right_id": user_id(right),
            "same_person": label,
        }
        for pair_id, right, label in labelled_pairs
    ]
    scored_df = score_pairs(
        make_df(spark, schemas.LABELLED_PAIRS_SCHEMA, rows), users_df
    )
    assert {row.pair_id: row.score for row in scored_df.collect()} == dict.fromkeys(
        [1, 2, 3, 5], 0.5
    )


def test_country_model_accuracy_on_held_out_users(spark, feed):
    rows = collect_dicts(learning.learn_missing_country(spark, feed.folder))
    train_country_counts = Counter(
        row["country"] for row in rows if not row["held_out"]
    )
    eval_rows = [row for row in rows if row["held_out"] and row["country"]]
    assert len(rows) == feed.stored_users().count() and len(eval_rows) >= 100
    assert {row["predicted_country"] for row in rows} <= train_country_counts.keys()
    assert sum(
        row["predicted_country"] == row["country"] for row in eval_rows
    ) >= 0.85 * len(eval_rows)


def test_country_is_inferred_from_postcode_format(spark, tmp_path):
    postcode_formats = {"Norland": "{}", "Eastmark": "0{}", "Île 😀": "{} AB"}
    expected_countries = {
        user_id(number): list(postcode_formats)[number % 3]
        for number in range(1000, 1090)
    }
    users = [
        make_user(
            number,
            address=f"x, {country}" if number % 7 else None,
            postcode=postcode_formats[country].format(number),
        )
        for number, country in enumerate(expected_countries.values(), start=1000)
    ]
    feed_dir = write_feed(
        tmp_path, stored_users=[*users, make_user(5, **BLANK_PROFILE)]
    )
    rows = learning.learn_missing_country(spark, feed_dir).collect()
    predicted_countries = {row.id: row.predicted_country for row in rows}
    assert predicted_countries.pop(user_id(5)) in postcode_formats
    assert predicted_countries == expected_countries


def test_held_out_addresses_do_not_leak_into_predictions(feed):
    users_df = feed.stored_users()
    modified_users_df = users_df.withColumn(
        "address", F.expr("if(right(id, 1) <= '2', 'x, Elsewhere', address)")
    )
    assert collect_multiset(
        infer_countries(modified_users_df).drop("country")
    ) == collect_multiset(infer_countries(users_df).drop("country"))


@pytest.mark.parametrize(
    ("known", "expected"), [([make_user(3)], "Norland"), ([make_user(2)], None)]
)
def test_country_model_handles_insufficient_training_data(spark, known, expected):
    users_df = make_df(
        spark, schemas.STORED_USERS_SCHEMA, [*known, make_user(7, **BLANK_PROFILE)]
    )
    assert collect_multiset(infer_countries(users_df).select("predicted_country")) == {
        (expected,): 2
    }


def test_anomalous_messages_rank_above_normal_messages(spark):
    rng = random.Random(10)
    first_names = ["Zoë", "Liam", "明美子"]
    normal_payloads = [
        make_profile(
            first_name=rng.choice(first_names),
            username=f"user{rng.randrange(100, 999)}",
        )
        for _ in range(500)
    ]
    # Synthetic malicious and malformed payloads. All but the last pass the not-null check.
    anomalous_payloads = [
        make_profile(first_name="<script>alert(1)</script>"),
        make_profile(address="buy now " * 2000),
        make_profile(email="zoe@example.com; DROP TABLE users"),
        make_profile(is_admin=True),
        b"\x00\xff",
    ]
    rows = [
        make_message(offset, value)
        for offset, value in enumerate(anomalous_payloads + normal_payloads)
    ]
    ranked = collect_dicts(
        detect_anomalies(make_df(spark, schemas.MESSAGES_SCHEMA, rows + rows[:3]))
    )
    assert [row["is_unusual"] for row in ranked] == [True] * 5 + [False] * 500
    assert {row["msg_offset"] for row in ranked[:5]} == set(range(5))
    assert (
        next(row["rarest_trait"] for row in ranked if row["msg_offset"] == 3) == "keys"
    )


def test_high_volume_anomalies_are_all_flagged_without_masking_others(spark):
    # Synthetic malicious payloads.
    anomalous_payloads = [
        make_profile(first_name=f"<script>alert({n})</script>") for n in range(1500)
    ] + [make_profile(is_admin=True)]
    normal_payloads = [make_profile(username=f"user{n}") for n in range(1000, 6000)]
    messages_df = make_df(
        spark,
        schemas.MESSAGES_SCHEMA,
        [
            make_message(offset, value)
            for offset, value in enumerate(anomalous_payloads + normal_payloads)
        ],
    )
    flagged_df = detect_anomalies(messages_df).where("is_unusual")
    assert {row.msg_offset for row in flagged_df.collect()} == set(range(1501))


def test_country_model_handles_high_cardinality_labels(spark):
    users = [
        make_user(n, address=f"x, Land {n // 10}", last_name=f"Family {n // 10}")
        for n in range(4000)
    ]
    held_out = (
        infer_countries(make_df(spark, schemas.STORED_USERS_SCHEMA, users))
        .where("held_out")
        .collect()
    )
    assert len({row.country for row in held_out}) == 400
    assert all(row.predicted_country == row.country for row in held_out)

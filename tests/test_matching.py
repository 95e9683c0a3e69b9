"""Tests for identity resolution and fuzzy name matching against brute-force results on synthetic users."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rosterflow import schemas
from rosterflow.operators.components import BLOCK_EDGES, connected_components
from rosterflow.operators.identities import resolve_identities
from rosterflow.operators.names import find_similar_names
from tests.support import collect_multiset, make_df, make_user, user_id


def groups_by_brute_force(edges):
    components = []
    for edge in map(frozenset, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return set(components)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("block_edges", [1, 60, BLOCK_EDGES])
def test_connected_components_on_chain_star_and_random_graphs(spark, block_edges):
    rng = random.Random(7)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(80)]
    edges += [(f"ray{n}", "hub") for n in range(100)]
    edges += [tuple(f"n{n}" for n in rng.sample(range(150), 2)) for _ in range(90)]
    rng.shuffle(edges)
    edges_df = make_df(
        spark, "a STRING, b STRING", [{"a": a, "b": b} for a, b in edges * 2]
    )
    nodes_by_component = defaultdict(list)
    for row in connected_components(edges_df, block_edges).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups_by_brute_force(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_identity_resolution_is_transitive_and_ignores_placeholders(spark):
    linked_users = [
        make_user(n, email=f" P{n // 2}@example.com", phone=f"(555) {(n + 1) // 2:04d}")
        for n in range(1, 300)
    ]
    unlinked_users = [make_user(n, email="n/a", phone="000-000") for n in (400, 401)]
    unlinked_users += [
        make_user(402, email="5550001", phone=None),
        make_user(403, email=None, phone=None) | {"id": "5550001"},
    ]
    actual = collect_multiset(
        resolve_identities(
            make_df(spark, schemas.STORED_USERS_SCHEMA, linked_users + unlinked_users)
        )
    )
    expected = [(row["id"], user_id(1), 299) for row in linked_users] + [
        (row["id"], row["id"], 1) for row in unlinked_users
    ]
    assert actual == Counter(expected)


@pytest.mark.parametrize(
    ("first_names", "letters", "lengths"),
    [
        (["a", "b", "ab"], "ab😀 ", range(1, 7)),
        (["commonname"], "abcé", range(2, 7)),
        (["annabel", "anabel", "annabelle", "hannibal"], "abcdefgh", range(1, 4)),
    ],
    ids=["dense", "one first name", "edits in both names"],
)
def test_similar_names_with_shared_placeholder_dob(
    spark, first_names, letters, lengths
):
    rng = random.Random(8)
    names = [
        (rng.choice(first_names), "".join(rng.choices(letters, k=rng.choice(lengths))))
        for _ in range(450)
    ]
    assert_similar_names(spark, names)


def test_long_names_match_with_edits_at_any_position(spark):
    rng = random.Random(9)
    original = "".join(rng.choices("abcdefghij", k=90))

    def apply_random_edit(text):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", "x"])
            + text[position + rng.choice([0, 1]) :]
        )

    names = [
        ("z", apply_random_edit(rng.choice([original, apply_random_edit(original)])))
        for _ in range(40)
    ]
    assert_similar_names(spark, names)


def assert_similar_names(spark, names):
    rows = [
        make_user(n, first_name=first.upper(), last_name=last)
        for n, (first, last) in enumerate(names)
    ]
    name_counts = Counter(" ".join(name_parts) for name_parts in names)
    expected = Counter(
        (a, b, distance, name_counts[a], name_counts[b])
        for a, b in combinations(sorted(name_counts), 2)
        if abs(len(a) - len(b)) <= 2 and (distance := edit_distance(a, b)) <= 2
    )
    assert expected
    assert (
        collect_multiset(
            find_similar_names(make_df(spark, schemas.STORED_USERS_SCHEMA, rows)).drop(
                "dob"
            )
        )
        == expected
    )

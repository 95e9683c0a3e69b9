"""Test the metric-space Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm import plans
from rosterflow.llm.metric_join import JoinSettings, Region
from rosterflow.llm.near_copies import find_near_copies, remove_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    make_text,
    read_texts,
    with_colliding_columns,
)


def shingles(text, length=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + length])
        for pos in range(max(len(words) - length + 1, bool(words)))
    }


def classes_by_brute_force(sets, threshold=Fraction(4, 5)):
    labels, degrees = list(range(len(sets))), [0] * len(sets)
    for (a, first), (b, second) in combinations(enumerate(sets), 2):
        overlap = len(first & second)
        if overlap and overlap >= threshold * (len(first) + len(second) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            labels_to_merge = (labels[a], labels[b])
            labels = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in labels
            ]
    return [
        {
            "doc_id": n,
            "n_shingles": len(sets[n]),
            "component_id": labels[n],
            "n_links": degrees[n],
        }
        for n in range(len(sets))
    ]


def build_joined_region(sets, settings):
    elements, earlier_elements = (
        pa.array(lists, pa.list_(pa.int64()))
        for lists in (list(map(list, sets)), [[]] * len(sets))
    )
    region = Region(elements, earlier_elements, np.ones(len(sets), int), settings)
    region.join(np.zeros(len(sets), int))
    return region


@pytest.mark.parametrize("seed", range(6))
def test_recursive_join_counts_each_link_once(seed):
    rng = random.Random(seed)
    sets = [
        set(range(start, start + rng.randint(20, 30)))
        for start in rng.choices(range(80), k=90)
    ]
    region = build_joined_region(sets, JoinSettings(pivots=2 + seed % 3, last_step=3))
    expected = classes_by_brute_force(sets)
    assert region.links.tolist() == [row["n_links"] for row in expected]
    assert region.labels.tolist() == [row["component_id"] for row in expected]


def test_triangle_inequality_partitions_distant_clusters_separately():
    sets = [
        {*range(100 * cluster, 100 * cluster + 50), -1 - n}
        for n in range(30)
        for cluster in range(4)
    ]
    region = build_joined_region(sets, JoinSettings())
    sides = np.zeros(len(sets), int)
    rows, children, _ = region.deal(
        region.compare(region.everyone, sides, pivots=4), sides[4:]
    )
    assert rows.tolist() == list(range(len(sets) - 4))
    assert len(set(children)) == len(set(zip(children, rows % 4))) == 4


def test_dense_cluster_takes_linear_time_without_link_counting():
    region = build_joined_region(
        [{*range(50), -1 - n} for n in range(3000)], JoinSettings(count_links=False)
    )
    assert not region.labels.any() and region.comparisons <= 10 * 3000


def test_plan_matches_brute_force(spark, test_data):
    expected = classes_by_brute_force(
        list(map(shingles, read_texts(test_data / "sf0.001")))
    )
    assert (
        collect_sorted_by_id(plans.near_copy_classes(spark, str(test_data / "sf0.001")))
        == expected
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_handles_regions_too_large_for_one_task(spark, as_if_large, count_links):
    texts = [apply_random_edits(make_text(120), n % 6, seed=n) for n in range(70)]
    base_words = make_text(400, seed=1).split()
    texts += [" ".join(base_words[pos : pos + 90]) for pos in range(0, 300, 7)]
    texts += [
        f"{make_text(60, seed=2)} {make_text(n, seed=100 + n)}" for n in range(1, 40)
    ]
    random.Random(0).shuffle(texts)
    settings = JoinSettings(
        count_links=count_links, task_load=8000, pivots=4, last_step=4
    )
    rows = collect_sorted_by_id(
        find_near_copies(make_documents(spark, texts), settings=settings)
    )
    expected = classes_by_brute_force(list(map(shingles, texts)))
    assert rows == [{name: row[name] for name in rows[0]} for row in expected]
    assert ("n_links" in rows[0]) == count_links


def test_prefix_filter_has_no_false_negatives_across_set_sizes(spark):
    rng = random.Random(3)
    texts = [
        " ".join(map(str, rng.sample(range(size + size // 2), size)))
        for size in list(range(1, 41)) * 6
    ]
    settings = JoinSettings(threshold=Fraction(3, 5))
    expected = classes_by_brute_force(
        [shingles(text, 1) for text in texts], settings.threshold
    )
    assert (
        collect_sorted_by_id(
            find_near_copies(make_documents(spark, texts), 1, settings)
        )
        == expected
    )


def test_handles_edge_case_texts_long_texts_and_threshold_boundary(spark):
    long_text = make_text(200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e f g h",
        "A b\nc d e f g h i",
        "p q r s t u v",
        "p q r s t u v w",
    ]
    texts += ["É", "é", "one one", long_text, apply_random_edits(long_text, 50)]
    rows = collect_sorted_by_id(find_near_copies(make_documents(spark, texts)))
    assert rows == classes_by_brute_force(list(map(shingles, texts)))


def test_remove_near_duplicates_handles_null_and_duplicate_ids(spark):
    input_rows = [
        (1, "same"),
        (1, "same"),
        (2, "SAME"),
        (3, "other"),
        (3, "same"),
        (4, None),
        (5, None),
        (None, "same"),
    ]
    docs = with_colliding_columns(
        make_documents(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in input_rows]
        )
    )
    rows = collect_sorted_by_id(remove_near_duplicates(docs))
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        row for row in input_rows if row[0] != 2
    ]
    assert_colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_copies(make_documents(spark, [])).collect() == []

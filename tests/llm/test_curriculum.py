"""Test curriculum data mixing with per-source weight schedules."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from rosterflow.llm.curriculum import (
    expand_to_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from rosterflow.llm.plans import SCHEDULES, curriculum_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    with_colliding_columns,
)
from tests.support import collect_dicts, make_df


def make_schedules(spark, **weights):
    rows = [
        {"source": source, "schedule": schedule} for source, schedule in weights.items()
    ]
    return make_df(spark, "source STRING, schedule ARRAY<DOUBLE>", rows)


def targets_by_brute_force(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return targets


def test_targets_are_capped_redistributed_and_met_deterministically(spark, as_if_large):
    rng = random.Random(1)
    doc_counts = {
        "hot": 600,
        "Z": 60,
        "b": 2,
        "é": 50,
        "😀": 100,
        "￿": 20,
        "": 30,
        None: 35,
    }
    input_rows = [
        {"text": "w " * rng.randint(1, 40), "source": name}
        for name, n in doc_counts.items()
        for _ in range(n)
    ]
    docs = make_documents(spark, [*input_rows, {"text": None, "source": "wordless"}])
    rows = collect_sorted_by_id(
        plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    )
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert row["taken"] == row["size"] * len(row["positions"]) <= 3 * row["size"]
        sizes[row["source"]] += len((row["text"] or "").split())
        sampled_words[row["source"]] += row["taken"]
    targets = targets_by_brute_force(sizes)
    assert {row["source"]: row["source_size"] for row in rows} == sizes
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=20)
    repartitioned_df = docs.repartition(5)
    assert (
        collect_sorted_by_id(
            plan_curriculum(
                repartitioned_df,
                assign_schedules_round_robin(repartitioned_df, SCHEDULES),
            )
        )
        == rows
    )


def test_training_order_follows_each_schedule(spark):
    weights = {"early": [4, 1, 0, 0], "flat": [1, 1], "late": [0, 0, 2, 3]}
    docs = make_documents(
        spark,
        [
            {"text": "one two", "source": source}
            for source in weights
            for _ in range(200)
        ],
    )
    ordered_df = expand_to_training_order(
        plan_curriculum(docs, make_schedules(spark, **weights))
    )
    assert "rangepartitioning" in get_physical_plan(
        ordered_df
    ) and "Python" not in get_physical_plan(ordered_df)
    samples = collect_dicts(ordered_df)
    assert [sample["position"] for sample in samples] == sorted(
        sample["position"] for sample in samples
    )
    times = np.linspace(0, 1, 100_001)
    cumulative_weights = {
        name: np.interp(times, np.linspace(0, 1, len(w)), w).cumsum()
        for name, w in weights.items()
    }
    weight_per_sample = sum(curve[-1] for curve in cumulative_weights.values()) / 600
    for source, curve in cumulative_weights.items():
        positions = [
            sample["position"] for sample in samples if sample["source"] == source
        ]
        assert np.interp(positions, times, curve / weight_per_sample) == pytest.approx(
            np.arange(len(positions)) + 0.5, abs=0.05
        )


@pytest.mark.parametrize("budget", [0.3, 0.7, 1.45])
def test_long_document_does_not_overshoot_source_target(spark, budget):
    sources = [f"s{n}" for n in range(12)]
    input_rows = [
        {"text": "w " * size, "source": source}
        for source in sources
        for size in [1000, *[10] * 100]
    ]
    sampled_words = Counter()
    uniform_schedules = make_schedules(spark, **dict.fromkeys(sources, [1, 1]))
    for row in collect_dicts(
        plan_curriculum(make_documents(spark, input_rows), uniform_schedules, budget)
    ):
        sampled_words[row["source"]] += row["taken"]
    assert dict(sampled_words) == pytest.approx(
        dict.fromkeys(sources, 2000 * budget), abs=5
    )


def test_handles_edge_case_rows_and_long_texts(spark):
    duplicate_rows = [{"doc_id": None, "text": "same row"}] * 2
    input_rows = [
        *EDGE_CASE_TEXTS,
        "long " * 500_000,
        {"text": "not scheduled", "source": "b"},
        *duplicate_rows,
    ]
    rows = collect_sorted_by_id(
        plan_curriculum(
            with_colliding_columns(make_documents(spark, input_rows)),
            make_schedules(spark, a=[1, 1]),
            budget=5,
        )
    )
    assert [row["size"] for row in rows] == [
        len((row["text"] or "").encode().split()) for row in rows
    ]
    assert len(rows) == len(input_rows)
    assert all(
        row["taken"] == (3 * row["size"] if row["source"] == "a" else 0) for row in rows
    )
    assert rows[-1]["positions"] != rows[-2]["positions"] and rows[0]["positions"] == []
    assert_colliding_columns_preserved(rows, "size", "target")


def test_text_column_is_not_shuffled_unless_selected(spark, test_data):
    plan = get_physical_plan(curriculum_mix(spark, str(test_data / "sf0.001")))
    assert "Exchange" in plan and "_aside_text" not in plan


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="none negative"):
        plan_curriculum(
            make_documents(spark, ["one"]), make_schedules(spark, a=[1, -1])
        )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        expand_to_training_order(
            plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
        ).collect()
        == []
    )

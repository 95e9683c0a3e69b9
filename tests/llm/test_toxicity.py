"""Tests for the toxicity model's held-out accuracy. Insults and group names are made-up nonsense words."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import plans
from rosterflow.llm.factorization import (
    FactorizationMachine,
    Features,
    TrainingSettings,
)
from rosterflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    make_text,
    with_colliding_columns,
    measure_peak_memory_mb,
    make_long_documents,
)
from tests.support import make_df


def make_labels(spark, pairs):
    return make_df(
        spark,
        "doc_id BIGINT, toxic INT",
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs],
    )


def test_linear_time_formula_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-1.0, rng.normal(size=6), rng.normal(size=(3, 6)))
    dense = rng.integers(0, 2, (40, 6))
    interaction_weights = np.triu(model.factors.T @ model.factors, 1)
    logits = (
        -1 + dense @ model.weights + ((dense @ interaction_weights) * dense).sum(axis=1)
    )
    assert model.probabilities(Features(*np.nonzero(dense), 40)) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_learns_term_interactions_where_linear_model_fails(spark):
    # Each insult is toxic only when paired with its target group, so the cases are not linearly separable.
    cases = {
        "grub zorks": 1,
        "snot blips": 1,
        "grub blips": 0,
        "snot zorks": 0,
        "": 0,
        " ": 0,
        "  ": 0,
    }
    texts = [f"{make_text(10, seed=n)} {case}" for n in range(150) for case in cases]
    docs = make_documents(spark, texts)
    labels = make_labels(spark, enumerate(list(cases.values()) * 150))
    test_docs = make_documents(
        spark, [f"{case} {make_text(10, seed=999)}" for case in cases]
    )

    def fit_predict(rank):
        model = fit_toxicity(docs, labels, training=TrainingSettings(rank=rank))
        return [
            row["predicted"]
            for row in collect_sorted_by_id(score_toxicity(test_docs, model))
        ]

    assert fit_predict(rank=8) == list(cases.values()) != fit_predict(rank=0)


def test_learns_interactions_between_individually_uninformative_terms(spark):
    # Every word, including the filler, appears in equal numbers of toxic and clean texts.
    cases = {"grub zorks": 1, "snot blips": 1, "grub blips": 0, "snot zorks": 0}
    docs = make_documents(
        spark, [f"{make_text(10, seed=n)} {case}" for n in range(150) for case in cases]
    )
    model = fit_toxicity(
        docs, make_labels(spark, enumerate(list(cases.values()) * 150))
    )
    test_docs = make_documents(
        spark, [f"{case} {make_text(10, seed=999)}" for case in cases]
    )
    assert [
        row["predicted"]
        for row in collect_sorted_by_id(score_toxicity(test_docs, model))
    ] == list(cases.values())


def test_plan_is_accurate_on_held_out_data_without_leakage(spark, test_data, tmp_path):
    folder = test_data / "sf0.01"
    rows = collect_sorted_by_id(plans.toxicity_scores(spark, str(folder)))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out_results = [
        (row.toxic, rows[row.doc_id]["predicted"])
        for row in labels.where(plans.is_held_out()).collect()
    ]
    assert np.mean([predicted for toxic, predicted in held_out_results if toxic]) >= 0.7
    assert (
        np.mean([predicted for toxic, predicted in held_out_results if not toxic])
        <= 0.03
    )

    flipped_labels = labels.withColumn(
        "toxic",
        F.when(plans.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    masked_docs = plans.read_documents(spark, str(folder)).withColumns(
        {"lang": F.lit("x"), "source": F.lit("x")}
    )
    masked_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_by_id(plans.toxicity_scores(spark, str(tmp_path))) == rows


def test_learns_predictive_terms_despite_many_near_duplicates(spark):
    texts = [f"{make_text(10, seed=n)} {'grub' * (n % 4 == 0)}" for n in range(800)]
    near_duplicates = [f"{make_text(100, seed=-999)} copy{n}" for n in range(2000)]
    labels = make_labels(
        spark,
        [
            (n, int(n % 4 == 0 or n >= len(texts)))
            for n in range(len(texts + near_duplicates))
        ],
    )
    model = fit_toxicity(make_documents(spark, texts + near_duplicates), labels)
    test_docs = make_documents(spark, ["plain grub", "plain"])
    assert [
        row["predicted"]
        for row in collect_sorted_by_id(score_toxicity(test_docs, model))
    ] == [1, 0]


def test_fit_does_not_hold_training_sample_in_memory(spark):
    docs = make_long_documents(spark)
    model, peak_mb = measure_peak_memory_mb(
        lambda: fit_toxicity(docs, docs.select("doc_id", "toxic"))
    )
    assert peak_mb < 100
    assert score_toxicity(docs, model).where("predicted != toxic").count() == 0


def test_handles_edge_case_rows_and_long_text(spark):
    texts = [f"{make_text(10, seed=n)} {'grub' * (n % 2)}" for n in range(100)]
    train_docs = make_documents(
        spark,
        [
            *texts,
            {"doc_id": 1, "text": None},
            {"doc_id": None, "text": "x"},
            *EDGE_CASE_TEXTS,
        ],
    )
    labels = make_labels(
        spark,
        [
            *((n, n % 2) for n in range(100)),
            (1, 0),
            (102, None),
            (103, 0),
            (999, 1),
            (None, 1),
        ],
    )
    model = fit_toxicity(with_colliding_columns(train_docs), labels)
    inputs = [
        *EDGE_CASE_TEXTS,
        f"{'plain ' * 500_000}grub",
        *[{"doc_id": None, "text": "“GRUB!”"}] * 2,
    ]
    scored_df = score_toxicity(
        with_colliding_columns(make_documents(spark, inputs)), model
    )
    rows = collect_sorted_by_id(scored_df)
    assert [row["predicted"] for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [1] * 3
    assert rows[0]["score"] == rows[1]["score"] > 0
    assert_colliding_columns_preserved(rows, "score")
    assert (
        get_physical_plan(scored_df.where("predicted = 0")).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("texts", [[], ["one", None]])
def test_returns_neutral_scores_without_training_labels(spark, texts):
    docs = make_documents(spark, texts)
    scored_df = score_toxicity(docs, fit_toxicity(docs, make_labels(spark, [])))
    assert [row.score for row in scored_df.collect()] == [0.5] * len(texts)

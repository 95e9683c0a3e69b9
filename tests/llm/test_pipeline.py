"""End-to-end tests for the corpus pipeline. The toxic term is a nonsense word made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline
from rosterflow.llm.pieces import decode_pieces
from rosterflow.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    make_text,
    with_colliding_columns,
    measure_peak_memory_mb,
    make_long_documents,
)
from tests.support import collect_multiset, collect_dicts, make_df

CLEAN_TEXTS = [make_text(100, seed=n) for n in range(60)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus of 60 clean pages with menu boilerplate, 40 toxic pages, a duplicate and a near-duplicate."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [f"home | about\n{text}" for text in CLEAN_TEXTS] + [
        f"{make_text(20, seed=n)} grub" for n in range(100, 140)
    ]
    texts += [CLEAN_TEXTS[0], apply_random_edits(CLEAN_TEXTS[1], 1)]
    rows = [
        {"text": text, "source": "ab"[n % 2], "n_chars": len(text)}
        for n, text in enumerate(texts)
    ]
    make_documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [{"doc_id": n, "toxic": int(n >= 60)} for n in range(100)]
    make_df(spark, "doc_id BIGINT, toxic INT", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def collect_stage_results(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_documents(spark, []).dtypes
        docs = results[name] = materialize(
            stage(spark, with_colliding_columns(docs), folder)
        )
    return results


def test_pipeline_applies_every_stage(spark, folder, tmp_path):
    results = collect_stage_results(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert {row.doc_id for row in results["toxicity"].collect()} == {
        *range(60),
        100,
        101,
    }
    assert all(
        "home" not in row.text and row.n_chars == len(row.text)
        for row in results["line_dedup"].collect()
    )
    assert collect_multiset(
        results["near_duplicates"].select("doc_id", "text")
    ) == Counter(enumerate(CLEAN_TEXTS))
    assert collect_multiset(results["mixing"].select("source")) == {
        ("a",): 20,
        ("b",): 40,
    }
    decoded_df = decode_pieces(corpus_pipeline.run(spark, folder, str(tmp_path)))
    assert collect_multiset(decoded_df.select("doc_id", "text")) == collect_multiset(
        results["mixing"].select("doc_id", "text")
    )
    output_paths = set(tmp_path.rglob("*"))
    assert (
        corpus_pipeline.run(spark, folder, str(tmp_path)).count() == 60
        and set(tmp_path.rglob("*")) == output_paths
    )


def test_toxicity_stage_trains_on_long_texts_with_bounded_memory(spark, tmp_path):
    docs = make_long_documents(spark).selectExpr("*", "length(text) AS n_chars")
    docs.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    filtered_df, peak_mb = measure_peak_memory_mb(
        lambda: corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    )
    assert peak_mb < 100
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == list(
        range(0, 4000, 2)
    )


def test_all_stages_handle_edge_case_rows(spark, folder):
    null_row = dict.fromkeys(corpus_pipeline.COLUMNS)
    inputs = [
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
        null_row,
        null_row | {"text": "no id"},
        *[{"doc_id": 50, "text": "twin"}] * 2,
    ]
    results = collect_stage_results(spark, make_documents(spark, inputs), folder)
    assert results["near_duplicates"].count() == len(inputs)
    encoded_rows = collect_dicts(results["sentencepiece"])
    assert len(encoded_rows) == results["mixing"].count() and all(
        row["round_trips"] for row in encoded_rows
    )
    assert sum(row["doc_id"] is None for row in encoded_rows) == 3


def test_all_stages_handle_empty_input(spark, folder):
    assert all(
        df.isEmpty()
        for df in collect_stage_results(
            spark, make_documents(spark, []), folder
        ).values()
    )

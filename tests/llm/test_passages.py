"""Tests for seed chaining, alignment and passage deduplication."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import plans
from rosterflow.llm.chaining import (
    Match,
    Passage,
    align,
    score_chains,
    build_chains,
    edit_distance,
)
from rosterflow.llm.passages import PassageSettings, remove_passages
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

MATCHES = st.lists(
    st.builds(Match, st.integers(0, 200), st.integers(0, 200), st.integers(1, 20)),
    max_size=25,
)


def assert_complete_and_sound(texts, rows, min_words=50):
    """Assert that all exact repeats are covered and each passage matches its source within the reported edit count."""
    doc_words = [(text or "").encode().lower().split() for text in texts]
    seen = set()
    for words, text, row in zip(doc_words, texts, rows, strict=True):
        covered = set()
        for match in row["passages"]:
            passage = words[match["first_word"] :][: match["n_words"]]
            source = doc_words[match["source_id"]][match["source_first_word"] :][
                : match["source_words"]
            ]
            assert match["source_id"] < row["doc_id"] and len(passage) >= min_words
            assert (
                text.encode().lower()[match["start"] : match["end"]].split() == passage
            )
            assert match["edits"] <= 0.2 * max(len(passage), len(source)) + 1e-9
            assert (
                passage == source
                or len(passage) > 300
                or edit_distance(passage, source) <= match["edits"]
            )
            covered.update(
                range(match["first_word"], match["first_word"] + match["n_words"])
            )
        windows = [
            tuple(words[pos : pos + min_words])
            for pos in range(len(words) - min_words + 1)
        ]
        assert all(
            covered >= set(range(pos, pos + min_words))
            for pos, window in enumerate(windows)
            if window in seen
        )
        assert row["text"].encode().lower().split() == [
            word for pos, word in enumerate(words) if pos not in covered
        ]
        seen.update(windows)


@settings(max_examples=200, deadline=None, database=None)
@given(MATCHES)
def test_tree_chaining_scores_match_quadratic_reference(matches):
    best_scores = {}
    for match in sorted(matches):
        gaps = {
            prev: (match.start - prev.end, match.source_start - prev.source_end)
            for prev in best_scores
        }
        gains = [
            best_scores[prev] - 0.1 * sum(gap)
            for prev, gap in gaps.items()
            if min(gap) >= 0
        ]
        best_scores[match] = match.length + max([0, *gains])
    assert score_chains(matches)[0] == pytest.approx(
        [best_scores[match] for match in matches]
    )
    chains = list(build_chains(matches, max_gap=30))
    assert sorted(sum(chains, [])) == sorted(matches)
    for first, second in (pair for chain in chains for pair in zip(chain, chain[1:])):
        assert (
            0 <= second.start - first.end <= 30
            and 0 <= second.source_start - first.source_end <= 30
        )


def test_alignment_extends_over_edits_and_splits_at_dissimilar_gap():
    source = list(range(100))
    words = [*source[:10], "new", *source[10:60], *source[62:]]
    assert list(align(words, source, [Match(21, 20, 8)], 50, 0.8)) == [
        Passage(0, 99, 0, 100, 3)
    ]
    words = [*source[:50], *["new"] * 40, *source[90:]]
    assert list(align(words, source, [Match(0, 0, 8), Match(90, 90, 8)], 50, 0.8)) == [
        Passage(0, 50, 0, 50, 0)
    ]


def test_plan_detects_all_exact_duplicate_passages(spark, test_data):
    rows = collect_sorted_by_id(
        plans.repeated_passages(spark, str(test_data / "sf0.001"))
    )
    assert any(row["n_passages"] for row in rows)
    assert_complete_and_sound(read_texts(test_data / "sf0.001"), rows)


def test_removes_edited_passages_and_preserves_clean_texts(spark):
    passage = make_text(200)
    copies = [
        f"{make_text(80, seed=n)} {apply_random_edits(passage, 10, seed=n)} {make_text(80, seed=-n - 1000)}"
        for n in range(1, 40)
    ]
    clean_texts = [
        f"{make_text(40, seed=500)} {make_text(100, seed=n)}" for n in range(100, 130)
    ]
    texts = [passage, *copies, *clean_texts, *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(remove_passages(make_documents(spark, texts)))
    assert_complete_and_sound(texts, rows)
    assert [row["doc_id"] for row in rows if row["passages"]] == list(range(1, 40))
    assert all(160 <= len(row["text"].split()) <= 170 for row in rows[1:40])


def apply_word_edits(text, positions, edit_type="replace"):
    words = text.split()
    for pos in sorted(positions, reverse=True):
        words[pos : pos + 1] = {
            "replace": [f"new{pos}"],
            "add": [f"new{pos}", words[pos]],
            "drop": [],
        }[edit_type]
    return " ".join(words)


def test_detects_short_passages_down_to_min_identity(spark):
    rng = random.Random(0)
    cases = [
        (size, range(3, size - 1, step), "replace")
        for size in (50, 60, 100)
        for step in (5, 7, 10)
    ]
    for size, percent, edit_type in product(
        (50, 60, 75, 100), (10, 15, 20), ("replace", "add", "drop")
    ):
        n_edits = size * percent // 100
        if edit_type != "drop" or size - n_edits >= 50:
            cases += [
                (size, rng.sample(range(1, size - 1), n_edits), edit_type)
                for _ in range(10)
            ]
    sources = [make_text(size, seed=n) for n, (size, _, _) in enumerate(cases)]
    copies = [
        apply_word_edits(source, positions, edit_type)
        for source, (_, positions, edit_type) in zip(sources, cases)
    ]
    contexts = [
        (make_text(30, seed=n + 1000), make_text(30, seed=n + 2000))
        for n in range(len(cases))
    ]
    texts = sources + [
        f"{prefix} {copy} {suffix}" for copy, (prefix, suffix) in zip(copies, contexts)
    ]
    rows = collect_sorted_by_id(remove_passages(make_documents(spark, texts)))
    assert_complete_and_sound(texts, rows)
    # A passage cannot end on a single matching word after five edits, as with the clean texts above.
    too_short = [
        size == 50 and set(range(44, 49)) <= set(positions)
        for size, positions, _ in cases
    ]
    assert [not row["passages"] for row in rows[len(cases) :]] == too_short
    for row, (prefix, suffix) in zip(rows[len(cases) :], contexts):
        assert row["text"].startswith(prefix) and row["text"].endswith(suffix)


@pytest.mark.parametrize("repeats", [1, 20])
def test_matches_edited_copy_to_source_despite_earlier_excerpts(
    spark, monkeypatch, repeats
):
    monkeypatch.setattr("rosterflow.llm.dense_seeds._BLOCK_OCCURRENCES", 20)
    source = make_text(120)
    excerpts = [
        " ".join(source.split()[pos : pos + 40]) for pos in range(0, 100, 20)
    ] * repeats
    texts = [
        f"{make_text(20, seed=n + 1)} {excerpt} {make_text(20, seed=n + 500)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [source, apply_word_edits(source, range(15, 120, 30))]
    rows = collect_sorted_by_id(remove_passages(make_documents(spark, texts)))
    assert_complete_and_sound(texts, rows)
    assert rows[-1]["text"] == ""
    assert [(match["source_id"], match["edits"]) for match in rows[-1]["passages"]] == [
        (len(excerpts), 4)
    ]


def test_detects_passages_when_first_occurrence_is_too_short(spark, as_if_large):
    rng = random.Random(2)
    shared_words = make_text(60).split()
    parts = [
        shared_words[:19],
        shared_words[10:29],
        shared_words[20:39],
        shared_words[30:49],
        shared_words[41:],
    ]
    parts += [
        shared_words[(pos := rng.randrange(40)) : pos + rng.randint(15, 26)]
        for _ in range(120)
    ]
    indexed_parts = enumerate(parts)
    texts = [
        f"{make_text(n % 9, seed=n + 1)} {' '.join(part)} {make_text(n % 7, seed=n + 500)}"
        for n, part in indexed_parts
    ]
    texts += ["ha " * 30, "ha " * 200, "ho hum " * 12, "ho hum " * 70]
    config = PassageSettings(min_words=20, max_gap=20, seed_words=4, seed_spacing=5)
    assert_complete_and_sound(
        texts,
        collect_sorted_by_id(remove_passages(make_documents(spark, texts), config)),
        min_words=20,
    )


def test_handles_duplicate_ids_null_ids_and_long_text(spark):
    long_text = make_text(400_000)
    other_text = make_text(100, seed=1)
    suffix = " ".join(long_text.split()[-50:])
    inputs = [
        (1, long_text),
        (2, suffix),
        (3, f"{other_text} {other_text}"),
        (3, f"{other_text} {other_text}"),
        (4, suffix),
        (4, f"😀 {suffix}"),
        (None, suffix),
    ]
    docs = with_colliding_columns(
        make_documents(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in inputs]
        )
    )
    rows = collect_sorted_by_id(remove_passages(docs))
    assert [row["text"] for row in rows] == [
        "" if doc_id == 2 else text for doc_id, text in inputs
    ]
    assert_colliding_columns_preserved(rows, "passages")


def test_handles_empty_input(spark):
    assert remove_passages(make_documents(spark, [])).collect() == []

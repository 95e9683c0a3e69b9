"""Test dense seed matching against a brute-force search, using synthetic repeated words and near-duplicate lines."""

import random
from collections import defaultdict

import numpy as np
import pytest

from rosterflow.llm import dense_seeds
from rosterflow.llm.dense_seeds import SimilarityBounds, dense_matches
from rosterflow.llm.documents import select_unique_documents
from tests.llm.corpus import make_documents, apply_random_edits, make_text
from tests.support import make_df


def collect_dense_matches(spark, texts, likeness, covered_ranges=()):
    ranges = [
        {"doc_id": doc_id, "low": low, "high": high}
        for doc_id, low, high in covered_ranges
    ]
    ranges = make_df(spark, "doc_id LONG, low LONG, high LONG", ranges)
    return dense_matches(
        select_unique_documents(make_documents(spark, texts)), ranges, likeness
    ).collect()


def passage_seeds_by_brute_force(texts, likeness, covered_ranges):
    """Return the uncovered seeds of every run that aligns with an earlier text, aligning from its first uncovered seed."""
    seed_size = likeness.seed_words
    context_radius = likeness.reach
    word_ids = {}
    contexts_by_seed = defaultdict(list)
    matched_seeds = set()
    covered_seeds = {
        (doc_id, pos)
        for doc_id, low, high in covered_ranges
        for pos in range(low, high - seed_size + 1)
    }
    for doc_id, text in enumerate(texts):
        words = [word_ids.setdefault(word, len(word_ids) + 1) for word in text.split()]
        contexts = np.lib.stride_tricks.sliding_window_view(
            np.pad(words, context_radius), 2 * context_radius
        )
        seeds = [
            (pos, tuple(words[pos : pos + seed_size]), contexts[pos])
            for pos in range(len(words) - seed_size + 1)
        ]
        for pos, seed, context in seeds:
            for source_context in (
                [] if (doc_id, pos) in covered_seeds else contexts_by_seed[seed]
            ):
                is_run_start = (
                    pos == 0
                    or (doc_id, pos - 1) in covered_seeds
                    or context[context_radius - 1] != source_context[context_radius - 1]
                )
                length = np.append((context == source_context) & (context > 0), False)[
                    context_radius:
                ].argmin()
                run = {
                    (doc_id, seed_pos)
                    for seed_pos in range(pos, pos + length - seed_size + 1)
                }
                if (
                    is_run_start
                    and not run <= matched_seeds
                    and dense_seeds._has_seed_alignment(
                        context, source_context, likeness
                    )
                ):
                    matched_seeds |= run
        for _, seed, context in seeds:
            contexts_by_seed[seed].append(context)
    return matched_seeds - covered_seeds


@pytest.mark.parametrize("is_split", [False, True])
def test_finds_all_passage_seeds_in_repeated_words_and_near_duplicate_lines(
    spark, monkeypatch, is_split
):
    if is_split:
        monkeypatch.setattr(dense_seeds, "_BLOCK_OCCURRENCES", 15)
        monkeypatch.setattr(dense_seeds, "_LEAST_PASS_BYTES", 100_000)
        monkeypatch.setattr(dense_seeds, "_WORDS_PER_BUCKET", 1_000)
    rng = random.Random(0)
    bounds = SimilarityBounds(20, 0.8)
    words = make_text(14).split()
    repetitive_texts = [
        "".join(f"{rng.choice(words)} " * rng.randint(1, 15) for _ in range(5))
        for _ in range(50)
    ]
    lines = [
        apply_random_edits(
            make_text(rng.randint(15, 26), seed=1), rng.randint(0, 7), seed=n
        )
        for n in range(100)
    ]
    texts = [
        *repetitive_texts,
        "ha " * 17,
        "ha " * 150,
        "ho " * 70,
        f"{'ho ' * 9}hum {'ho ' * 10}",
    ]
    texts += [
        f"{make_text(n % 19, seed=n + 2)} {line} {make_text(n % 23, seed=n + 500)}"
        for n, line in enumerate(lines)
    ]
    covered_ranges = [
        (doc_id, 2, 14)
        for doc_id, text in enumerate(texts)
        if doc_id % 4 == 0 and len(text.split()) >= 14
    ]
    matched_seeds = {
        (run.doc_id, pos)
        for run in collect_dense_matches(spark, texts, bounds, covered_ranges)
        for pos in range(run.start, run.start + run.length - 3)
        if not ((run.doc_id, 2, 14) in covered_ranges and 2 <= pos <= 10)
    }
    assert len(matched_seeds) > 1000 and matched_seeds == passage_seeds_by_brute_force(
        texts, bounds, covered_ranges
    )


def test_match_is_emitted_once_when_source_is_covered(spark):
    source = make_text(61).split()
    texts = [" ".join(source), " ".join([*source[:30], "new", *source[31:]])]
    matches = collect_dense_matches(
        spark, texts, SimilarityBounds(50, 0.8), [(0, 0, 61)]
    )
    assert sorted(map(tuple, matches)) == [(1, 0, 0, 0, 30), (1, 0, 0, 31, 30)]


def test_repeated_word_run_is_aligned_only_once(spark):
    texts = [f"{'ha ' * 40}{word} {'ho ' * 40}" for word in ("old", "new")]
    matches = collect_dense_matches(spark, texts, SimilarityBounds(50, 0.8))
    assert sorted(map(tuple, matches)) == [(1, 0, 0, 0, 40), (1, 0, 0, 41, 40)]

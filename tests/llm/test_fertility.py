"""Test tokenizer fertility metrics against pure Python, and threshold bands on synthetic low-quality text."""

import math
import random
from collections import Counter
from statistics import mean

import pytest

from rosterflow.llm import plans
from rosterflow.llm.fertility import fit_bands, evaluate_fertility, measure_fertility
from rosterflow.llm.vocabularies import BYTE_PAIR_FILE, PIECE_FILE, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    make_text,
    read_texts,
    with_colliding_columns,
)

TO_CYRILLIC = str.maketrans("abcdeéfghilmnoprstuv", "абцдеэфгхилмнопрстув")


def counts_by_brute_force(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated_words,
        "base_failed": len(words) < 20 or 100 * num_repeated_words > 30 * len(words),
    }


def fertility_by_brute_force(text, vocabulary):
    words = [word.decode() for word in (text or "").encode().split()]
    token_ids = [
        token_id
        for word in words
        for token_id in vocabulary.encode(f" {word}".removeprefix(vocabulary.lead))
    ]
    if not token_ids:
        return 0, 0, 0
    entropy = sum(
        count / len(token_ids) * math.log2(len(token_ids) / count)
        for count in Counter(token_ids).values()
    )
    max_entropy = math.log2(min(max(len(token_ids), 2), 256))
    return (
        sum(map(len, words)) / len(token_ids),
        float(vocabulary.is_fallback[token_ids].mean()),
        entropy / max_entropy,
    )


def test_metrics_match_brute_force_on_edge_case_texts(spark):
    def make_text_with_repeat(repeat_length, gap_length):
        return f"{make_text(repeat_length)} {make_text(gap_length, seed=1)} {make_text(repeat_length)}"

    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n a\n\n \n \na\r",
        "a▁b ▁ #*$%&|<>!",
        "ha " * 9,
        "ha " * 8,
        make_text(19),
        make_text(20),
    ]
    texts += [
        make_text_with_repeat(15, 70),
        make_text_with_repeat(15, 69),
        make_text_with_repeat(7, 10),
    ]
    vocabularies = [Vocabulary.load(file) for file in (PIECE_FILE, BYTE_PAIR_FILE)]
    for row, text in zip(
        collect_sorted_by_id(
            measure_fertility(make_documents(spark, texts).coalesce(1))
        ),
        texts,
        strict=True,
    ):
        assert counts_by_brute_force(text).items() <= row.items()
        expected = map(
            mean,
            zip(
                *(
                    fertility_by_brute_force(text, vocabulary)
                    for vocabulary in vocabularies
                )
            ),
        )
        assert [
            row["chars_per_token"],
            row["fallback_share"],
            row["token_entropy"],
        ] == pytest.approx(list(expected))


def test_plan_keeps_clean_and_rejects_low_quality_documents(spark, test_data):
    data_dir = test_data / "sf0.01"
    rows = collect_sorted_by_id(plans.fertility_verdicts(spark, str(data_dir)))
    for row, text in zip(rows, read_texts(data_dir), strict=True):
        assert counts_by_brute_force(text).items() <= row.items() and not (
            row["base_failed"] and row["kept"]
        )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    outcomes = [
        (label.quality, rows[label.doc_id]["kept"])
        for label in labels
        if not rows[label.doc_id]["base_failed"]
    ]
    assert mean(is_kept for is_clean, is_kept in outcomes if is_clean) >= 0.99
    assert mean(is_kept for is_clean, is_kept in outcomes if not is_clean) <= 0.5


def test_bands_are_fitted_per_language_and_script(spark):
    rng = random.Random(0)
    reference_docs = [make_text(100, seed=n) for n in range(30)]
    reference_docs += [
        {"text": text.translate(TO_CYRILLIC), "lang": "ru"} for text in reference_docs
    ]
    bands = fit_bands(measure_fertility(make_documents(spark, reference_docs)))
    clean_text = make_text(100, seed=99)
    small_vocabulary = "anble conde erfor ingish".split()
    cases = [
        ({"text": clean_text}, "Latin", None),
        ({"text": clean_text, "lang": None}, "Latin", None),
        ({"text": clean_text.translate(TO_CYRILLIC), "lang": "uk"}, "Cyrillic", None),
        ({"text": " ".join(f"明美{n}" for n in range(100))}, "Han", None),
        (
            {"text": clean_text.replace(" ", "🧿 "), "lang": "nl"},
            "Latin",
            "byte_fallback",
        ),
        (
            {"text": " ".join(f"x{rng.getrandbits(64):x}" for _ in range(100))},
            "Latin",
            "short_tokens",
        ),
        (
            {
                "text": " ".join(
                    f"{word} international" for word in clean_text.split()[:50]
                )
            },
            "Latin",
            "long_tokens",
        ),
        (
            {"text": " ".join(rng.choices(small_vocabulary, k=100))},
            "Latin",
            "low_entropy",
        ),
    ]
    rows = collect_sorted_by_id(
        evaluate_fertility(
            make_documents(spark, [input_row for input_row, _, _ in cases]), bands=bands
        )
    )
    assert [(row["script"], row["reason"], row["kept"]) for row in rows] == [
        (s, r, not r) for _, s, r in cases
    ]


@pytest.mark.parametrize("others", [10, 30])
def test_gibberish_with_rare_length_or_script_is_rejected_by_fallback_band(
    spark, others
):
    rng = random.Random(0)
    hex_gibberish = " ".join(f"x{rng.getrandbits(64):x}" for _ in range(300))
    tamil_gibberish = " ".join(
        "".join(rng.choices("கஙசஞடணதநபமயரலவழளறன", k=9)) for _ in range(100)
    )
    texts = [
        hex_gibberish,
        tamil_gibberish,
        make_text(300, seed=99),
        *(make_text(100, seed=n) for n in range(others)),
    ]
    rows = collect_sorted_by_id(evaluate_fertility(make_documents(spark, texts)))
    assert not any(row["base_failed"] for row in rows)
    assert [row["kept"] for row in rows] == [False, False] + [True] * (1 + others)


def test_handles_null_ids_and_very_long_text(spark):
    long_text = f"{make_text(400_000)} {make_text(8)}"
    input_rows = [
        long_text,
        None,
        *[{"doc_id": None, "text": make_text(30), "lang": None}] * 2,
    ]
    rows = collect_sorted_by_id(
        evaluate_fertility(with_colliding_columns(make_documents(spark, input_rows)))
    )
    assert [(row["n_words"], row["kept"]) for row in rows] == [
        (400_008, True),
        (0, False),
        (30, True),
        (30, True),
    ]
    assert rows[0]["n_repeat_words"] == 16
    assert_colliding_columns_preserved(rows, "n_words", "kept", "script")


def test_empty_input_returns_no_rows(spark):
    assert evaluate_fertility(make_documents(spark, [])).collect() == []

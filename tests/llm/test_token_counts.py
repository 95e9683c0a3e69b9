"""Tests comparing chunked token counts with the reference tokenizers run on full texts."""

import os
import random

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import plans
from rosterflow.llm.token_counts import count_tokens
from rosterflow.llm.vocabularies import BYTE_PAIR_FILE, PIECE_FILE, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_text,
    read_texts,
    with_colliding_columns,
)
from tests.support import collect_multiset

FRAGMENTS = [
    *"  \n\n\t'.,_-1²é明の。😀́ \x1c▁",
    "'s",
    "'ll",
    "the",
    "ing",
    "A",
    "42",
    "<|endoftext|>",
    "<s>",
]


@pytest.fixture(scope="module")
def library():
    """Map each tokenizer file to its reference library's encode function."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    bpe_tokenizer = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{BYTE_PAIR_FILE}")
    return {
        BYTE_PAIR_FILE: lambda text: bpe_tokenizer.encode(
            text, add_special_tokens=False
        ).ids,
        PIECE_FILE: sentencepiece.SentencePieceProcessor(
            model_file=f"{tokenizer_dir}/{PIECE_FILE}"
        ).encode,
    }


@pytest.fixture(scope="module")
def byte_pairs():
    return Vocabulary.load(BYTE_PAIR_FILE)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map("".join)
)
def test_token_ids_match_reference_and_safe_splits_preserve_them(
    library, byte_pairs, text
):
    encode = library[BYTE_PAIR_FILE]
    assert byte_pairs.encode(text).tolist() == encode(text)
    text = text.replace("<|", "")
    for pos in range(1, len(text)):
        if byte_pairs.always_splits(text[pos - 1 : pos + 1]):
            assert encode(text[:pos]) + encode(text[pos:]) == encode(text)


def test_encodes_long_whitespace_run(library, byte_pairs):
    text = " " * 1_100_000 + "end"
    assert byte_pairs.encode(text).tolist() == library[BYTE_PAIR_FILE](text)


def test_rejects_tokenizer_without_known_safe_split_points():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_plan_matches_reference_tokenizer(spark, test_data, library):
    rows = collect_sorted_by_id(plans.token_counts(spark, str(test_data / "sf0.01")))
    assert any(row["n_chunks"] > 1 for row in rows)
    for row, text in zip(rows, read_texts(test_data / "sf0.01"), strict=True):
        n_tokens = len(library[BYTE_PAIR_FILE](text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()),
            n_tokens,
            n_tokens > 512,
        )


@pytest.mark.parametrize("file", [BYTE_PAIR_FILE, PIECE_FILE])
def test_counts_match_reference_when_small_chunks_need_wider_overlap(
    spark, library, file
):
    rng = random.Random(4)
    texts = [
        "a" * 5000,
        f"{make_text(2000)} {'a' * 700} {make_text(2000)}",
        f"{' ' * 900}x",
        "<|endoftext|>" * 200,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(50, 900))) for _ in range(150)
    ]
    rows = collect_sorted_by_id(
        count_tokens(
            make_documents(spark, texts), file, chunk_chars=100, overlap_chars=1
        )
    )
    assert [row["n_tokens"] for row in rows] == [
        len(library[file](text or "")) for text in texts
    ]
    assert rows[0]["n_chunks"] == 1 < rows[1]["n_chunks"]


def test_handles_duplicate_ids_null_ids_and_long_text(spark, library):
    long_text = make_text(200_000)
    inputs = [{"doc_id": 1, "text": long_text}] * 2 + [
        {"doc_id": None, "text": long_text},
        {"doc_id": None, "text": "one"},
    ]
    n_tokens = len(library[BYTE_PAIR_FILE](long_text))
    counts_df = count_tokens(
        with_colliding_columns(make_documents(spark, inputs))
    ).select("doc_id", "n_tokens")
    assert collect_multiset(counts_df) == {
        (1, n_tokens): 2,
        (None, n_tokens): 1,
        (None, 1): 1,
    }


def test_handles_empty_input(spark):
    assert count_tokens(make_documents(spark, [])).collect() == []

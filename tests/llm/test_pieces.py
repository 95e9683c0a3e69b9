"""Tests comparing the trie-based Viterbi search with SentencePiece and exhaustive segmentation."""

import os
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import plans
from rosterflow.llm.pieces import Lattice, decode_pieces, encode_pieces
from rosterflow.llm.vocabularies import PIECE_FILE, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    make_text,
    read_texts,
    with_colliding_columns,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{PIECE_FILE}"
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(PIECE_FILE)


@pytest.fixture(scope="module")
def lattice(vocabulary):
    return Lattice(vocabulary, follow_merges=True)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("  aabeinrst=-.\n\ré明😀①", min_size=1, max_size=40),
        max_size=8,
        unique=True,
    )
)
def test_token_ids_match_sentencepiece(library, lattice, words):
    assert lattice.encode(
        pa.array([f" {word}" for word in words], pa.string())
    ).to_pylist() == [library.encode(word) for word in words]


def test_selects_highest_scoring_path_without_merges(library, vocabulary):
    @cache
    def compute_best_score(word):
        prefixes = [
            word[:size]
            for size in range(1, len(word) + 1)
            if word[:size] in vocabulary.pieces
        ]
        return max(
            (
                vocabulary.pieces[prefix][1] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    words = sorted({f" {word}" for word in make_text(500).split()})
    for word, ids in zip(
        words,
        Lattice(vocabulary, follow_merges=False).encode(pa.array(words)).to_pylist(),
    ):
        assert library.decode(ids) == word[1:] and sum(
            library.get_score(ids)
        ) == compute_best_score(word)


def test_scores_common_prefix_once(vocabulary):
    lattice = Lattice(vocabulary, follow_merges=True)
    words = [" interesting", " in", " internal", " interest", "x"]
    lattice.encode(pa.array(words))
    assert lattice.visited_nodes == len(
        {word[:size] for word in words for size in range(1, len(word) + 1)}
    )


def test_plan_matches_sentencepiece_without_shuffle(spark, test_data, library):
    encoded_df = plans.piece_ids(spark, str(test_data / "sf0.01"))
    assert "Exchange" not in get_physical_plan(encoded_df)
    rows = collect_sorted_by_id(encoded_df)
    assert [row["ids"] for row in rows] == library.encode(
        read_texts(test_data / "sf0.01")
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) for row in rows
    )


def test_edge_case_and_long_texts_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(400_000),
        "ab" * 20_000,
        " " * 1000,
        "a▁b",
        "twin",
        "twin",
    ]
    inputs = [*texts[:-2], *[{"doc_id": None, "text": "twin"}] * 2]
    rows = collect_sorted_by_id(
        decode_pieces(
            encode_pieces(
                with_colliding_columns(make_documents(spark, inputs).coalesce(1))
            )
        )
    )
    assert [row["ids"] for row in rows] == library.encode(
        [text or "" for text in texts]
    )
    assert [row["text"] for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert [row["round_trips"] for row in rows] == [text != "a▁b" for text in texts]
    assert_colliding_columns_preserved(rows, "ids")


def test_decodes_null_special_and_invalid_token_ids(spark, library):
    id_lists = [
        None,
        [1, *library.encode("hi"), 2],
        [None, -1, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    encoded_df = make_df(
        spark,
        "doc_id INT, ids ARRAY<INT>",
        [{"doc_id": n, "ids": ids} for n, ids in enumerate(id_lists)],
    )
    assert [row["text"] for row in collect_sorted_by_id(decode_pieces(encoded_df))] == [
        "",
        "hi",
        "",
        "�",
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_text(spark, texts):
    assert [
        row["ids"]
        for row in collect_sorted_by_id(
            decode_pieces(encode_pieces(make_documents(spark, texts)))
        )
    ] == [[]] * len(texts)

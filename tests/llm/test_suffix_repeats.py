"""Tests comparing suffix-array deduplication with a brute-force sliding-window reference."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import plans
from rosterflow.llm.spans import text_without_spans
from rosterflow.llm.suffix_repeats import longest_previous_factors, remove_repeats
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


def spans_by_brute_force(texts, length):
    """For each text, yield the byte spans of previously seen windows and those of all repeated windows."""
    texts = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [text[pos : pos + length] for pos in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    seen = set()
    for text, windows in zip(texts, windows_by_doc):
        later_mask, repeated_mask = bytearray(len(text)), bytearray(len(text))
        for pos, window in enumerate(windows):
            if window in seen:
                later_mask[pos : pos + length] = b"x" * length
            if counts[window] > 1:
                repeated_mask[pos : pos + length] = b"x" * length
            seen.add(window)
        yield [
            [match.span() for match in re.finditer(b"x+", mask)]
            for mask in (later_mask, repeated_mask)
        ]


def bytes_outside_spans(text, spans):
    remaining = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del remaining[start:end]
    return bytes(remaining)


def spans_to_tuples(spans):
    return [(span["start"], span["end"]) for span in spans]


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=30))
def test_longest_previous_factors(text):
    def lcp_length(first, second):
        return len(os.path.commonprefix([text[first:], text[second:]]))

    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:])
    actual = longest_previous_factors(
        np.array(suffix_array),
        np.array(list(map(lcp_length, suffix_array, suffix_array[1:])), int),
    )
    assert actual.tolist() == [
        max((lcp_length(pos, prev) for prev in range(pos)), default=0)
        for pos in range(len(text))
    ]


def test_plan_removes_all_occurrences_of_repeats(spark, test_data):
    texts = read_texts(test_data / "sf0.001")
    rows = collect_sorted_by_id(plans.repeated_bytes(spark, str(test_data / "sf0.001")))
    for row, text, (later_spans, repeated_spans) in zip(
        rows, texts, spans_by_brute_force(texts, 200), strict=True
    ):
        n_bytes = len(text.encode())
        remaining = bytes_outside_spans(text, repeated_spans)
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (
            n_bytes,
            n_bytes - len(remaining),
            len(repeated_spans),
        )
        assert row["kept_sha256"] == hashlib.sha256(remaining).hexdigest()
        assert row["n_later_bytes"] == n_bytes - len(
            bytes_outside_spans(text, later_spans)
        )


@pytest.mark.parametrize(("length", "bucket_pieces"), [(12, 1024), (40, 2)])
def test_keeps_first_occurrence_even_when_buckets_are_split(
    spark, as_if_large, length, bucket_pieces
):
    rng = random.Random(length)
    passage = make_text(9)

    def make_noise():
        return "".join(rng.choices("abé\x00", k=rng.randint(0, 40)))

    texts = [
        make_noise() + passage[rng.randint(0, 20) : -rng.randint(1, 20)] + make_noise()
        for _ in range(150)
    ]
    texts += [
        "ab" * 100,
        "a" * 300,
        "a" * length,
        "b" * (length - 1),
        "b" * (length - 1),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        remove_repeats(
            make_documents(spark, texts).repartition(3),
            length,
            bucket_pieces=bucket_pieces,
        )
    )
    for row, text, (later_spans, repeated_spans) in zip(
        rows, texts, spans_by_brute_force(texts, length), strict=True
    ):
        assert (
            spans_to_tuples(row["later_spans"]),
            spans_to_tuples(row["repeated_spans"]),
        ) == (later_spans, repeated_spans)
        assert row["kept_bytes"] == bytes_outside_spans(text, later_spans)
        assert row["text"] == row["kept_bytes"].decode(errors="replace")


def test_removes_spans_without_python_udfs(spark):
    rng = random.Random(0)
    cases = [(text, []) for text in EDGE_CASE_TEXTS] + [
        ("é😀" * 50_000, [(pos, pos + 2) for pos in range(0, 300_000, 5)])
    ]
    for text in EDGE_CASE_TEXTS[2:] * 20:
        offsets = range(len(text.encode()) + 1)
        cases.append(
            (
                text,
                sorted(
                    sorted(rng.sample(offsets, 2)) for _ in range(rng.randint(1, 4))
                ),
            )
        )
    inputs = [
        {
            "doc_id": doc_id,
            "text": text,
            "spans": [{"start": start, "end": end} for start, end in spans],
        }
        for doc_id, (text, spans) in enumerate(cases)
    ]
    docs = make_df(
        spark,
        "doc_id LONG, text STRING, spans ARRAY<STRUCT<start: LONG, end: LONG>>",
        inputs,
    ).repartition(2)
    cleaned_df = docs.select("doc_id", text_without_spans(docs["spans"]).alias("kept"))
    assert "Python" not in get_physical_plan(cleaned_df)
    for row, (text, spans) in zip(collect_sorted_by_id(cleaned_df), cases, strict=True):
        covered = {pos for start, end in spans for pos in range(start, end)}
        assert row["kept"] == bytes(
            byte for pos, byte in enumerate((text or "").encode()) if pos not in covered
        )


def test_handles_duplicate_ids_null_ids_and_long_text(spark):
    long_text = make_text(400_000)
    other_text = make_text(100, seed=1)
    suffix = long_text[-1000:]
    inputs = [
        (1, long_text),
        (2, suffix),
        (3, other_text),
        (3, other_text),
        (4, suffix),
        (4, f"~{suffix}"),
        (5, "ha " * 100_000),
        (None, suffix),
    ]
    docs = with_colliding_columns(
        make_documents(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in inputs]
        )
    )
    rows = collect_sorted_by_id(remove_repeats(docs))
    assert [row["text"] for row in rows] == [
        long_text,
        "",
        other_text,
        other_text,
        suffix,
        f"~{suffix}",
        "ha ",
        suffix,
    ]
    assert_colliding_columns_preserved(rows, "kept_bytes")


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []

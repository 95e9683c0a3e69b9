"""Test bit-parallel alignment against the full edit distance DP table."""

import sys

from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import chaining
from rosterflow.llm.chaining import (
    Match,
    Passage,
    align,
    edit_distance,
    max_passage_edits,
)

WORDS = st.lists(st.integers(0, 3), max_size=80)
thorough_settings = settings(max_examples=200, deadline=None, database=None)


def build_table(words, source):
    table = [list(range(len(source) + 1))]
    for row_index, word in enumerate(words, start=1):
        prev_row, row = table[-1], [row_index]
        for pos, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[pos] + (word != source_word),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
        table.append(row)
    return table


def count_executed_lines(func):
    """Call ``func`` and return its result and the number of Python lines executed."""
    events, previous_trace = [], sys.gettrace()

    def trace(frame, event, arg):
        events.append(event)
        return trace

    sys.settrace(trace)
    try:
        return func(), events.count("line")
    finally:
        sys.settrace(previous_trace)


@thorough_settings
@given(WORDS, WORDS)
def test_edit_distance_matches_dp_table(words, source):
    assert edit_distance(words, source) == build_table(words, source)[-1][-1]


@thorough_settings
@given(WORDS, WORDS, st.integers(0, 40))
def test_banded_alignment_finds_all_furthest_ends_within_max_edits(
    words, source, max_edits
):
    table = build_table(words, source)
    expected = {
        (table[pos][source_pos], source_pos - pos): pos
        for pos, word in enumerate(words, start=1)
        for source_pos, source_word in enumerate(source, start=1)
        if word == source_word and table[pos][source_pos] <= max_edits
    }
    assert chaining._furthest_ends(words, source, max_edits) == expected


def test_edit_distance_avoids_quadratic_loop():
    edits, line_count = count_executed_lines(
        lambda: edit_distance(range(50), range(10, 60))
    )
    assert edits == 20 and line_count < 50 * 50


def test_passage_extension_avoids_quadratic_loop():
    words = list(range(1000))
    source = [*range(400), *range(2000, 2600)]
    passages, line_count = count_executed_lines(
        lambda: list(align(words, source, [Match(0, 0, 8)], 400, 0.8))
    )
    assert (
        passages == [Passage(0, 400, 0, 400, 0)]
        and line_count < max_passage_edits(400, 0.8) ** 2
    )

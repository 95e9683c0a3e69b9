"""Test the array helpers against pure Python reference implementations."""

import weakref

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterflow.llm import arrays

fast_settings = settings(max_examples=60, deadline=None, database=None)


@fast_settings
@given(st.lists(st.text("aA é\t\x00\n", max_size=24), max_size=6))
def test_splits_and_hashes_words(texts):
    words = arrays.Words.of(pa.array(["cut off", *texts], pa.string())[1:], lower=True)
    expected = [text.encode().lower().split() for text in texts]
    flat_words = sum(expected, [])
    assert words.spelled().to_pylist() == flat_words
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(flat_words))
        == len(set(words.hashes()))
        == len(set(zip(flat_words, words.hashes())))
    )


@fast_settings
@given(
    st.lists(st.text("ab", max_size=40), max_size=5),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_minimizer_runs_cover_each_window_once_and_agree_on_identical_windows(
    texts, kmer_size, extra_bytes
):
    data, offsets = arrays.flatten_bytes(pa.array(texts, pa.string()))
    window_size = kmer_size + extra_bytes
    runs = arrays.Minimizers.of(data, offsets, window_size, kmer_size)
    starts = arrays.concat_ranges(runs.starts, runs.windows)
    seen = {}
    assert starts.tolist() == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - window_size + 1)
    ]
    for pos, run in zip(starts, arrays.parent_indices(runs.windows)):
        minimizer = (runs.keys[run], runs.cores[run] - pos)
        assert (
            seen.setdefault(data[pos : pos + window_size].tobytes(), minimizer)
            == minimizer
        )


def test_minimizer_runs_are_not_split_at_chunk_boundaries():
    data = np.random.default_rng(0).integers(0, 256, 200_000).astype(np.uint8)
    runs = arrays.Minimizers.of(data, np.array([0, len(data)]), 200, 66)
    assert (np.diff(runs.cores) > 0).all() and runs.windows.sum() == len(data) - 199


@fast_settings
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 8), st.integers(1, 8))
def test_rebatch_by_key_does_not_split_groups(keys, batch_rows, target_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    groups = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(groups, []) == sorted(keys)
    assert all(first[-1] < second[0] for first, second in zip(groups, groups[1:]))


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 50)), max_size=6))
def test_extract_byte_ranges_does_not_retain_source_buffer(byte_ranges):
    data = np.arange(100, dtype=np.uint8)
    data_ref = weakref.ref(data)
    column = arrays.extract_byte_ranges(
        data, *np.array(byte_ranges, np.int64).reshape(-1, 2).T
    )
    del data
    assert data_ref() is None
    assert column == pa.array(
        [bytes(range(start, start + size)) for start, size in byte_ranges], pa.binary()
    )

"""Exact substring deduplication using suffix arrays and longest-previous-factor arrays.

The longest previous factor (LPF) of a position is the longest substring that starts there and also
earlier in the corpus. In suffix order, that earlier start is the nearest smaller position before
or after it (Crochemore and Ilie, "Computing longest previous factor in linear time", 2008).

A single suffix array would be eight times the size of the corpus, so suffixes are partitioned into
buckets by the minimizer of their first ``min_length`` bytes, their *window*. Suffixes with equal
windows always share a bucket. Consecutive suffixes with the same minimizer are shuffled as one
*segment* of text, and only if the minimizer occurs more than once. Identical segments are
deduplicated, and buckets that are still oversized are split using longer substrings as keys. Hashes
are used only for bucketing: every match is found by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import arrays, spans
from rosterflow.llm.documents import select_unique_documents, with_document_results
from rosterflow.operators.skew import join_salted, join_small, disable_broadcast
from rosterflow.scratch import materialize, self_cleaning

# ``lead`` is the offset of the minimizer within the segment's first window.
_SEGMENT_SCHEMA = "key LONG, lead LONG, text BINARY, doc_id LONG, start LONG, end LONG"
_REPEAT_SCHEMA = "doc_id LONG, start LONG, end LONG, is_later BOOLEAN"

_SEGMENTS_PER_SUFFIX_ARRAY = 256
_SPLIT_FACTOR = 12


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    bucket_pieces: int = 1024,
) -> DataFrame:
    """Remove repeated substrings of at least ``min_length`` bytes from each row's text.

    Texts are compared as UTF-8 bytes and ordered by document id. A substring may repeat within a
    document and overlap itself, but never crosses documents. ``repeated_spans`` covers all
    occurrences of repeated substrings, and ``later_spans`` all but the first. ``later_spans`` is
    removed if ``keep_first`` is set, and ``repeated_spans`` otherwise. ``kept_bytes`` holds the
    remaining bytes; ``text`` decodes them, replacing partial characters with U+FFFD.
    ``bucket_pieces`` limits segments per bucket to bound task memory and does not affect the result.

    Null texts are treated as empty, and long texts are not truncated. Rows with the same id and text
    count as one document and get the same result. Rows whose id is null or has conflicting texts
    are not searched, and nothing is removed from them. Empty input returns no rows. Other columns
    are preserved unless their names collide with an output column.
    """

    def build_fields(result: Column) -> Column:
        later, repeated = (
            F.coalesce(result[name], F.array())
            for name in ("later_spans", "repeated_spans")
        )
        kept_bytes = spans.text_without_spans(later if keep_first else repeated)
        return F.struct(
            later.alias("later_spans"),
            repeated.alias("repeated_spans"),
            kept_bytes.alias("kept_bytes"),
        )

    deduplicated = with_document_results(
        docs,
        _spans_by_document(select_unique_documents(docs), min_length, bucket_pieces),
        build_fields,
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute the LPF array. ``lcp[i]`` is the longest common prefix (LCP) length of sorted suffixes i and i + 1."""
    left_lcp = _lcp_with_previous_smaller(suffix_array, lcp)
    right_lcp = _lcp_with_previous_smaller(suffix_array[::-1], lcp[::-1])[::-1]
    lpf = np.empty_like(left_lcp)
    lpf[suffix_array] = np.maximum(left_lcp, right_lcp)
    return lpf


def _lcp_with_previous_smaller(
    positions: np.ndarray, adjacent_lcp: np.ndarray
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, by pointer jumping."""
    lcp = np.concatenate([[0], adjacent_lcp])
    active = np.arange(len(positions))
    pointers = active - 1
    while len(active):
        active = active[
            (lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
        skipped = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        pointers[active] = pointers[skipped]
    return lcp


@self_cleaning
def _spans_by_document(texts: DataFrame, length: int, bucket_pieces: int) -> DataFrame:
    """Return ``later_spans`` and ``repeated_spans`` for each document that contains a repeat."""

    def collect_spans(condition: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(condition, F.struct("start", "end"))))

    # A later occurrence is also a repeat, so include it in both groups when merging.
    is_later_flags = F.array_distinct(F.array(F.lit(False), "is_later"))
    repeats = _find_repeated_spans(
        _find_candidate_segments(texts, length), length, bucket_pieces
    ).repartition("doc_id")
    return (
        spans.merge_spans(
            repeats.withColumn("is_later", F.explode(is_later_flags)),
            ("doc_id", "is_later"),
        )
        .groupBy("doc_id")
        .agg(
            collect_spans(F.col("is_later")).alias("later_spans"),
            collect_spans(~F.col("is_later")).alias("repeated_spans"),
        )
    )


def _core_length(length: int) -> int:
    return max(1, length // 3)


@self_cleaning
def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments whose minimizer occurs more than once. Only these can contain a repeat."""

    def count_keys(batches):
        for batch in arrays.rebatch_by_text_size(batches):
            runs = arrays.Minimizers.of(
                *arrays.flatten_bytes(batch["text"]), length, _core_length(length)
            )
            keys = pa.table(
                {"doc_id": batch["doc_id"].take(runs.rows), "key": runs.keys}
            )
            counts = keys.group_by(["doc_id", "key"], use_threads=False).aggregate(
                [("key", "count")]
            )
            yield from counts.to_batches()

    def extract_segments(batches):
        for batch in arrays.rebatch_by_text_size(batches):
            data, offsets = arrays.flatten_bytes(batch["text"])
            runs = arrays.Minimizers.of(data, offsets, length, _core_length(length))
            candidates = np.flatnonzero(np.isin(runs.keys, batch["keys"].flatten()))
            for batch_slice in arrays.split_by_size(runs.windows[candidates] + length):
                indices = candidates[batch_slice]
                rows = runs.rows[indices]
                starts = runs.starts[indices]
                sizes = runs.windows[indices] + length - 1
                yield pa.record_batch(
                    {
                        "key": runs.keys[indices],
                        "lead": runs.cores[indices] - starts,
                        "text": arrays.extract_byte_ranges(data, starts, sizes),
                        "doc_id": batch["doc_id"].take(rows),
                        "start": starts - offsets[rows],
                        "end": starts - offsets[rows] + sizes,
                    }
                )

    key_counts = materialize(
        texts.mapInArrow(count_keys, "doc_id LONG, key LONG, key_count LONG")
    )
    repeated_keys = (
        key_counts.groupBy("key")
        .agg(F.sum("key_count").alias("total"))
        .where("total > 1")
    )
    candidate_keys = materialize(
        join_salted(key_counts, repeated_keys, ["key"], "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list("key").alias("keys"))
    )
    return texts.join(disable_broadcast(candidate_keys), "doc_id").mapInArrow(
        extract_segments, _SEGMENT_SCHEMA
    )


def _find_repeated_spans(
    segments: DataFrame, length: int, bucket_pieces: int
) -> DataFrame:
    """Return spans covering exactly the repeated windows. ``is_later`` flags those with an earlier occurrence."""
    span_dfs = []
    # Windows share a bucket if their minimizer offsets differ by less than this width.
    width = length - _core_length(length) + 1
    while True:
        unique_segments = materialize(
            segments.groupBy("key", "lead", "text")
            .agg(
                F.min(F.struct("doc_id", "start", "end")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("key", "lead", "text", "first.*", "copies")
        )
        buckets = materialize(unique_segments.groupBy("key").count().where("count > 1"))
        is_oversized = (F.col("count") > bucket_pieces) & F.lit(width > 1)
        duplicates = segments.join(unique_segments, ["doc_id", "start"], "left_anti")
        span_dfs += [
            duplicates.select("doc_id", "start", "end", F.lit(True).alias("is_later")),
            unique_segments.where("copies > 1").select(
                "doc_id", "start", "end", F.lit(False).alias("is_later")
            ),
            join_small(
                unique_segments, buckets.where(~is_oversized), ["key"], "left_semi"
            )
            .select("key", "text", "doc_id", "start")
            .repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(partial(_search_buckets, length=length), _REPEAT_SCHEMA),
        ]
        if buckets.where(is_oversized).isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)
        width = -(-width // _SPLIT_FACTOR)
        segments = _split_segments(
            join_small(
                unique_segments, buckets.where(is_oversized), ["key"], "left_semi"
            ),
            length,
            width,
        )


def _split_segments(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments into bands of ``width`` minimizer offsets, keyed by the bytes a band's windows share.

    Identical windows have the same minimizer offset, so they still share a bucket.
    """
    last_lead = f"lead - (end - start - {length})"
    return (
        segments.withColumn(
            "band",
            F.expr(f"explode(sequence(({last_lead}) DIV {width}, lead DIV {width}))"),
        )
        .withColumn("low", F.expr(f"greatest(band * {width}, {last_lead})"))
        .withColumn("high", F.expr(f"least(band * {width} + {width - 1}, lead)"))
        .selectExpr(
            f"xxhash64(band, substring(text, int(lead - band * {width} + 1), {length - width + 1})) AS key",
            "high AS lead",
            f"substring(text, int(lead - high + 1), int(high - low + {length})) AS text",
            "doc_id",
            "start + lead - high AS start",
            f"start + lead - low + {length} AS end",
        )
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes by their first ``length`` bytes, a few buckets at a time, and yield the repeated spans."""
    for segments in arrays.rebatch_by_key(batches, "key", _SEGMENTS_PER_SUFFIX_ARRAY):
        # Sort so that a smaller position means an earlier occurrence in the corpus.
        segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = arrays.flatten_bytes(segments["text"])
        counts = np.diff(offsets) - length + 1
        suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[
            arrays.concat_ranges(offsets[:-1], counts)
        ]
        suffix_array = np.argsort(suffixes.view(f"S{length}").ravel())
        suffixes = suffixes[suffix_array]
        mismatches = suffixes[1:] != suffixes[:-1]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), length)

        is_later = longest_previous_factors(suffix_array, lcp) == length
        is_repeated = np.zeros_like(is_later)
        is_repeated[suffix_array[1:][lcp == length]] = True
        is_repeated[suffix_array[:-1][lcp == length]] = True

        segment_ids = arrays.parent_indices(counts)
        starts = arrays.concat_ranges(segments["start"].to_numpy(), counts)
        runs = arrays.run_offsets(segment_ids, is_repeated, is_later)
        first, last = (
            indices[is_repeated[runs[:-1]]] for indices in (runs[:-1], runs[1:] - 1)
        )
        yield pa.record_batch(
            {
                "doc_id": segments["doc_id"].take(segment_ids[first]),
                "start": starts[first],
                "end": starts[last] + length,
                "is_later": is_later[first],
            }
        )

"""Exact token counts by resynchronising overlapping chunks.

Long documents are split into overlapping chunks that are encoded in parallel. Tokens near a chunk's
edges may be wrong because context is missing. Adjacent chunks are therefore joined at a *sync point*:
an offset in their overlap where both have a token boundary and the tokenizer is guaranteed to split.
Between two sync points, a chunk's tokens match those of the full text. If an overlap has no sync
point, the document is retried with larger overlaps, in the worst case until it fits in one chunk.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm import arrays
from rosterflow.llm.documents import text_or_empty
from rosterflow.llm.vocabularies import BYTE_PAIR_FILE, Vocabulary
from rosterflow.scratch import materialize, self_cleaning

# ``head`` and ``tail`` are the overlap lengths, in characters, with the previous and next chunk.
_CHUNK_SCHEMA = "row LONG, place LONG, head LONG, tail LONG, text STRING"
# ``head`` and ``tail`` map each candidate sync point in the overlap to the number of chunk tokens before it.
_ENCODED_SCHEMA = "row LONG, place LONG, head MAP<LONG, LONG>, tail MAP<LONG, LONG>"

_OVERLAP_GROWTH_FACTOR = 16


def count_tokens(
    docs: DataFrame,
    tokenizer: str = BYTE_PAIR_FILE,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Count tokens, returning ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each input row.

    Counts match the tokenizer's own library on the full text, without BOS or EOS tokens.
    ``chunk_chars`` and ``overlap_chars`` bound the work per task and do not affect token counts.
    The overlap is at least as long as the longest token, so a special token always appears intact
    in one of two adjacent chunks.

    Null and empty texts have no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are counted
    independently, even if they are duplicated or have no id. Empty input returns no rows. Other
    columns are ignored.
    """
    vocabulary = Vocabulary.load(tokenizer)
    overlap = max(overlap_chars, *map(len, vocabulary.tokens))
    texts = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )

    @F.arrow_udf("long")
    def count_unchunked(batch: pa.Array) -> pa.Array:
        return pa.array(
            [len(vocabulary.encode(text.as_py())) for text in batch], pa.int64()
        )

    is_single_chunk = F.col("n_bytes") <= chunk_chars
    short_counts = texts.where(is_single_chunk).select(
        "doc_id",
        "n_bytes",
        count_unchunked("text").alias("n_tokens"),
        F.lit(1).cast("long").alias("n_chunks"),
    )
    return short_counts.unionByName(
        _count_in_chunks(
            texts.where(~is_single_chunk), vocabulary, chunk_chars, overlap
        )
    )


@self_cleaning
def _count_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    texts = pending = materialize(
        texts.withColumn("row", F.monotonically_increasing_id())
    )
    aligned_dfs = []
    while True:
        stride = max(stride, 2 * overlap)
        chunks = pending.select("row", "text").mapInArrow(
            partial(_split_into_chunks, stride=stride, overlap=overlap), _CHUNK_SCHEMA
        )
        encoded = chunks.repartition("row", "place").mapInArrow(
            partial(_encode_chunks, vocabulary=vocabulary), _ENCODED_SCHEMA
        )
        merged_counts = materialize(_merge_chunk_counts(encoded))
        aligned_dfs.append(merged_counts.where("is_aligned"))
        unaligned = merged_counts.where("NOT is_aligned")
        if unaligned.isEmpty():
            counts = reduce(DataFrame.union, aligned_dfs)
            return texts.join(counts, "row").select(
                "doc_id", "n_bytes", "n_tokens", "n_chunks"
            )
        pending = texts.join(unaligned, "row", "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        chunks = []
        for row_id, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
            starts = range(0, max(1, len(text) - overlap), stride)
            chunks += [
                {
                    "row": row_id,
                    "place": start,
                    "head": 0 if start == starts[0] else overlap,
                    "tail": 0 if start == starts[-1] else overlap,
                    "text": text[start : start + stride + overlap],
                }
                for start in starts
            ]
        yield pa.RecordBatch.from_pylist(chunks)


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    def find_sync_points(
        text: str, offsets: np.ndarray, start: int, size: int
    ) -> dict[int, int]:
        token_indices = range(*np.searchsorted(offsets, [start + 1, start + size]))
        # If a character spans several tokens, keep the last boundary at its offset, which follows the character.
        boundaries = dict(
            zip(
                offsets[token_indices.start : token_indices.stop].tolist(),
                token_indices,
            )
        )
        return {
            pos - start: n
            for pos, n in boundaries.items()
            if vocabulary.always_splits(text[pos - 1 : pos + 1])
        }

    map_type = pa.map_(pa.int64(), pa.int64())
    for batch in arrays.rebatch_by_text_size(batches):
        heads, tails = [], []
        for head, tail, text in zip(
            *(batch[name].to_pylist() for name in ("head", "tail", "text"))
        ):
            ids = vocabulary.encode(text)
            offsets = arrays.lengths_to_offsets(vocabulary.characters[ids]) - len(
                vocabulary.lead
            )
            heads.append(find_sync_points(text, offsets, 0, head) if head else {0: 0})
            tails.append(
                find_sync_points(text, offsets, len(text) - tail, tail)
                if tail
                else {0: len(ids)}
            )
        columns = [
            batch["row"],
            batch["place"],
            pa.array(heads, map_type),
            pa.array(tails, map_type),
        ]
        yield pa.record_batch(columns, ["row", "place", "head", "tail"])


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Sum each document's token counts between sync points, and flag whether every overlap has a sync point."""
    window = Window.partitionBy("row").orderBy("place")

    def count_tokens_before_sync(col_name: str, adjacent_map):
        sync_points = F.array_intersect(
            F.map_keys(col_name),
            F.map_keys(F.coalesce(adjacent_map.over(window), col_name)),
        )
        return F.col(col_name)[F.array_min(sync_points)]

    token_count = count_tokens_before_sync(
        "tail", F.lead("head")
    ) - count_tokens_before_sync("head", F.lag("tail"))
    return (
        encoded.withColumn("tokens", token_count)
        .groupBy("row")
        .agg(
            F.sum("tokens").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.bool_and(F.isnotnull("tokens")).alias("is_aligned"),
        )
    )

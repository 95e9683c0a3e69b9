"""Remove passages that duplicate an earlier document, verbatim or with edits, using collinear chaining.

1. Extract a sparse sample of word k-mers (minimizers) from each document as *seeds*.
2. Join each seed to its first occurrence in the corpus, so matches never outnumber seeds.
3. Chain the matches of each document pair with gap costs, using a Fenwick tree.
4. Fetch excerpts around each chain and align them word by word.

If a seed occurs three or more times, its first occurrence can mask a longer match with a later one.
Where that is possible, every window of the minimum passage length is also used as a seed. This finds
every verbatim passage and resolves duplicate clusters without all-pairs comparison.

Edits can break all sparse seeds, or leave only those that also occur in an earlier quote. Words that
are still uncovered are therefore searched again with ``dense_seeds``, whose matches go through steps 3 and 4.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.llm import arrays, spans
from rosterflow.llm.chaining import Match, align, align_exactly, build_chains
from rosterflow.llm.dense_seeds import SimilarityBounds, dense_matches
from rosterflow.llm.documents import select_unique_documents, with_document_results
from rosterflow.operators.skew import join_salted, narrowed_to, disable_broadcast
from rosterflow.scratch import materialize, self_cleaning

_SEED_SCHEMA = "seed LONG, doc_id LONG, start LONG, is_first BOOLEAN"
_CHAIN_SCHEMA = "doc_id LONG, source_id LONG, chain ARRAY<STRUCT<start: LONG, source_start: LONG, length: LONG>>"
_EXCERPT_SCHEMA = "doc_id LONG, low LONG, high LONG, offset LONG, text BINARY"
_PASSAGE_SCHEMA = (
    "doc_id LONG, start LONG, end LONG, first_word LONG, n_words LONG, "
    "source_id LONG, source_first_word LONG, source_words LONG, edits LONG"
)

# Excerpt bounds are rounded to multiples of this many words, so similar chains reuse one excerpt.
_EXCERPT_GRID = 32
_MATCH_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class PassageSettings:
    """Settings for duplicate passage detection.

    A passage needs at least ``min_words`` words, an identity of at least ``min_identity``, and no
    run of ``max_gap`` unmatched words. Sparse seeds have ``seed_words`` words and start at most
    ``seed_spacing`` words apart. Dense seed parameters are derived from ``min_words`` and ``min_identity``.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 50
    seed_words: int = 8
    seed_spacing: int = 12

    def __post_init__(self):
        if self.seed_words + self.seed_spacing - 1 > self.min_words:
            raise ValueError(
                "A passage of min_words words would not be sure to hold a seed"
            )

    @property
    def least_chain_words(self) -> int:
        """Minimum word span of a verbatim passage's sparse seeds. Shorter chains are left to the dense pass."""
        return min(2 * self.seed_words, self.min_words - 2 * (self.seed_spacing - 1))

    @property
    def likeness(self) -> SimilarityBounds:
        return SimilarityBounds(self.min_words, self.min_identity)


@self_cleaning
def find_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per passage duplicated from a document with a smaller id (``source_id``).

    ``start`` and ``end`` are byte offsets. ``first_word``, ``n_words``, ``source_first_word``,
    ``source_words`` and ``edits`` are measured in words, which are compared with A-Z lowercased.
    Passages may overlap but are never nested. Ties between identical spans go to the fewest edits,
    then the smallest source id. See ``remove_passages`` for edge cases.
    """
    texts = select_unique_documents(docs)
    sparse_passages = _align_passages(
        texts, _find_chains(texts, settings), settings, settings.min_words, align
    )
    covered = sparse_passages.selectExpr(
        "doc_id", "first_word AS low", "first_word + n_words AS high"
    )
    dense_chains = materialize(
        _chain_by_document(
            dense_matches(texts, covered, settings.likeness), settings, least_words=1
        )
    )
    dense_passages = _align_passages(
        texts, dense_chains, settings, settings.likeness.reach, align_exactly
    )
    dedup_window = Window.orderBy(
        "start", F.desc("end"), "edits", "source_id", "source_first_word"
    )
    prev_max_end = F.max("end").over(
        dedup_window.partitionBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sparse_passages.union(dense_passages)
        .withColumn("reached", prev_max_end)
        .where("reached IS NULL OR end > reached")
        .drop("reached")
    )


def remove_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove duplicate passages from ``text`` and list them in ``passages``, keeping each first occurrence.

    Null text is treated as empty, and long texts are never truncated. Repeats within a document
    are ignored. Rows with the same id and text count as one document and get the same result.
    Rows whose id is null or has conflicting texts are not searched and keep their full text. Empty input
    returns no rows. Other columns pass through unless their names collide with an output column.
    """

    def build_fields(result: Column) -> Column:
        passages = F.coalesce(result["passages"], F.array())
        return F.struct(
            passages.alias("passages"),
            spans.text_without_spans(passages).cast("string").alias("text"),
        )

    passage_list = F.array_sort(
        F.collect_list(F.struct("*").dropFields("doc_id"))
    ).alias("passages")
    return with_document_results(
        docs,
        find_passages(docs, settings).groupBy("doc_id").agg(passage_list),
        build_fields,
    )


@self_cleaning
def _find_chains(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    sparse_seeds = _find_shared_seeds(
        texts.mapInArrow(partial(_minimizer_seeds, settings=settings), _SEED_SCHEMA)
    )
    # A duplicated window has a shared seed at least every ``seed_spacing`` words.
    ranges = (
        spans.merge_spans(
            sparse_seeds.withColumn("end", F.col("start") + settings.seed_spacing),
            most=F.max("occurrences"),
        )
        .where("most > 2")
        .selectExpr(
            "doc_id",
            f"start - {settings.seed_spacing - 1} AS low",
            f"end + {settings.seed_words - 1} AS high",
        )
        .where(F.col("high") - F.col("low") >= settings.min_words)
    )
    window_seeds = _find_shared_seeds(
        _with_ranges(texts, ranges).mapInArrow(
            partial(_window_seeds, settings=settings), _SEED_SCHEMA
        )
    )
    matches = (
        sparse_seeds.withColumn("length", F.lit(settings.seed_words))
        .union(window_seeds.withColumn("length", F.lit(settings.min_words)))
        .where("doc_id != source_id")
        .selectExpr(
            "doc_id", "source_id", "source_start - start AS shift", "start", "length"
        )
    )
    return _chain_by_document(matches, settings, settings.least_chain_words)


def _chain_by_document(
    matches: DataFrame, settings: PassageSettings, least_words: int
) -> DataFrame:
    partitioned = matches.repartition("doc_id").sortWithinPartitions("doc_id")
    return _map_rows(
        partitioned,
        partial(_chain_matches, settings=settings, least_words=least_words),
        _CHAIN_SCHEMA,
    )


@self_cleaning
def _align_passages(
    texts: DataFrame, found: DataFrame, settings: PassageSettings, room: int, aligner
) -> DataFrame:
    """Align the chains in ``found`` into passages, with ``room`` words of padding at each end for extension."""
    doc_key, source_key = (
        _excerpt_key(*cols, room)
        for cols in (("doc_id", "start"), ("source_id", "source_start"))
    )
    excerpts = _extract_excerpts(
        texts, found.select(F.inline(F.array(doc_key, source_key)))
    ).select(F.struct("doc_id", "low", "high").alias("key"), "low", "offset", "text")
    sources = excerpts.selectExpr(
        "key AS source_key", "low AS source_low", "text AS source"
    )
    pairs = join_salted(
        found.withColumn("source_key", source_key),
        disable_broadcast(sources),
        ["source_key"],
        "inner",
    )
    pairs = pairs.join(disable_broadcast(excerpts), doc_key == F.col("key")).drop(
        "key", "source_key"
    )
    return _map_rows(
        pairs,
        partial(_align_chains, settings=settings, aligner=aligner),
        _PASSAGE_SCHEMA,
    )


@self_cleaning
def _find_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Return occurrences of seeds found in multiple documents, each joined to the seed's first occurrence."""
    seeds = materialize(seeds)
    first_seen = materialize(
        seeds.groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.max("doc_id").alias("last_id"),
            F.min_by("start", F.when(F.col("is_first"), F.col("doc_id"))).alias(
                "source_start"
            ),
            F.count("*").alias("occurrences"),
        )
        .where("source_id < last_id")
        .drop("last_id")
    )
    shared_seeds = join_salted(
        narrowed_to(seeds, first_seen, "seed"),
        first_seen,
        ["seed"],
        "inner",
        sample_from=seeds,
    )
    return shared_seeds.drop("seed", "is_first")


def _with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Inner join each text to its distinct word ranges, collected into ``lows`` and ``highs`` arrays."""
    doc_ranges = ranges.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("low", "high"))).alias("ranges")
    )
    doc_ranges = doc_ranges.selectExpr(
        "doc_id", "ranges.low AS lows", "ranges.high AS highs"
    )
    return texts.join(disable_broadcast(doc_ranges), "doc_id")


def _word_ranges(
    batch: pa.RecordBatch, words: arrays.Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each range's row index and its bounds, clipped to the row's words."""
    (lows, bounds), (highs, _) = arrays.flatten_lists(
        batch["lows"]
    ), arrays.flatten_lists(batch["highs"])
    rows = arrays.parent_indices(np.diff(bounds))
    return rows, np.maximum(lows, 0), np.minimum(highs, words.counts[rows])


def _minimizer_seeds(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    window_size = settings.seed_words + settings.seed_spacing - 1
    for batch in arrays.rebatch_by_text_size(batches):
        words = arrays.Words.of(batch["text"], lower=True)
        minimizers = arrays.Minimizers.of(
            words.hashes(), words.bounds, window_size, settings.seed_words
        )
        yield _build_seed_batch(
            batch,
            minimizers.rows,
            minimizers.cores - words.bounds[minimizers.rows],
            minimizers.keys,
            settings.seed_spacing,
        )


def _window_seeds(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        words = arrays.Words.of(batch["text"], lower=True)
        rows, lows, highs = _word_ranges(batch, words)
        window_counts = np.maximum(highs - lows - settings.min_words + 1, 0)
        rows = np.repeat(rows, window_counts)
        starts = arrays.concat_ranges(lows, window_counts)
        seeds = arrays.ngram_hashes(words.hashes(), settings.min_words)[
            words.bounds[rows] + starts
        ]
        yield _build_seed_batch(
            batch, rows, starts, seeds.view(np.int64), settings.min_words
        )


def _build_seed_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    seeds: np.ndarray,
    block_size: int,
):
    """Build a batch of seed rows. In repetitive text, keep only a seed's first and last occurrence per block."""
    order = np.lexsort((seeds, rows))
    block_bounds = arrays.run_offsets(
        rows[order], seeds[order], starts[order] // block_size
    )
    keep_mask, is_first = np.zeros((2, len(seeds)), bool)
    keep_mask[order[block_bounds[:-1]]] = keep_mask[order[block_bounds[1:] - 1]] = True
    is_first[order[arrays.run_offsets(rows[order], seeds[order])[:-1]]] = True
    columns = {
        "seed": seeds,
        "doc_id": batch["doc_id"].take(rows),
        "start": starts,
        "is_first": is_first,
    }
    return pa.record_batch(columns).filter(keep_mask)


def _chain_matches(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings, least_words: int
) -> Iterator[list[tuple]]:
    for batch in arrays.rebatch_by_key(batches, "doc_id", _MATCH_BATCH_SIZE):
        batch = batch.sort_by([(name, "ascending") for name in batch.column_names])
        doc_ids, source_ids, shifts, starts, lengths = (
            column.to_numpy() for column in batch.columns
        )
        # Merge nearby seeds on a diagonal into one match. Offset each diagonal so one running maximum covers all.
        diag_offsets = (
            arrays.parent_indices(
                np.diff(arrays.run_offsets(doc_ids, source_ids, shifts))
            )
            << 32
        )
        max_ends = np.maximum.accumulate(diag_offsets + starts + lengths)
        first_idx = np.flatnonzero(
            np.append(
                True,
                (diag_offsets + starts)[1:] > max_ends[:-1] + settings.seed_spacing,
            )
        )
        ends = (max_ends - diag_offsets)[np.append(first_idx[1:], len(batch)) - 1]
        doc_ids, source_ids, shifts, starts = (
            doc_ids[first_idx],
            source_ids[first_idx],
            shifts[first_idx],
            starts[first_idx],
        )
        matches = np.stack([starts, starts + shifts, ends - starts], axis=1)
        pair_bounds = arrays.run_offsets(doc_ids, source_ids)
        span_lengths = np.maximum.reduceat(
            ends, pair_bounds[:-1]
        ) - np.minimum.reduceat(starts, pair_bounds[:-1])
        candidates = np.flatnonzero(span_lengths >= least_words)
        yield [
            (doc_ids[low], source_ids[low], chain)
            for low, high in zip(pair_bounds[candidates], pair_bounds[candidates + 1])
            for chain in build_chains(
                [Match(*match) for match in matches[low:high].tolist()],
                settings.max_gap,
            )
            if chain[-1].end - chain[0].start >= least_words
        ]


def _excerpt_key(id_col: str, start_field: str, room: int) -> Column:
    """Build the excerpt join key: a document id and the chain's word range in it, padded by ``room`` words."""
    first = F.col("chain")[0]
    last = F.element_at("chain", -1)
    low = F.floor(F.greatest(first[start_field] - room, F.lit(0)) / _EXCERPT_GRID)
    high = F.ceil((last[start_field] + last["length"] + room) / _EXCERPT_GRID)
    return F.struct(
        F.col(id_col).alias("doc_id"),
        (low * _EXCERPT_GRID).alias("low"),
        (high * _EXCERPT_GRID).alias("high"),
    )


def _extract_excerpts(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Extract the bytes of each distinct word range, along with their ``offset`` in the document."""

    def slice_texts(batches):
        for batch in arrays.rebatch_by_text_size(batches):
            words = arrays.Words.of(batch["text"], lower=True)
            rows, lows, highs = _word_ranges(batch, words)
            first = words.bounds[rows] + lows
            last = words.bounds[rows] + highs - 1
            starts = words.starts[first]
            sizes = words.starts[last] + words.lengths[last] - words.starts[first]
            keys = pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "low": lows,
                    "high": batch["highs"].flatten(),
                    "offset": starts - words.text_bounds[rows],
                }
            )
            for chunk in arrays.split_by_size(sizes):
                yield keys[chunk].append_column(
                    "text",
                    arrays.extract_byte_ranges(words.data, starts[chunk], sizes[chunk]),
                )

    return materialize(
        _with_ranges(texts, ranges).mapInArrow(slice_texts, _EXCERPT_SCHEMA)
    )


def _align_chains(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings, aligner
) -> Iterator[list[tuple]]:
    for batch in arrays.rebatch_by_text_size(batches):
        tokenized = arrays.Words.of(batch["text"])
        passages = []
        for row, first_word, first_byte in zip(
            batch.to_pylist(), tokenized.bounds, tokenized.text_bounds
        ):
            low, source_low, offset = (
                row["low"],
                row["source_low"],
                row["offset"] - first_byte,
            )
            chain = [
                Match(
                    match["start"] - low,
                    match["source_start"] - source_low,
                    match["length"],
                )
                for match in row["chain"]
            ]
            words = row["text"].split()
            source_words = row["source"].split()
            for alignment in aligner(
                words, source_words, chain, settings.min_words, settings.min_identity
            ):
                first = first_word + alignment.start
                last = first_word + alignment.end - 1
                byte_range = (
                    offset + tokenized.starts[first],
                    offset + tokenized.starts[last] + tokenized.lengths[last],
                )
                word_span = low + alignment.start, alignment.end - alignment.start
                source_span = (
                    source_low + alignment.source_start,
                    alignment.source_end - alignment.source_start,
                )
                passages.append(
                    (
                        row["doc_id"],
                        *byte_range,
                        *word_span,
                        row["source_id"],
                        *source_span,
                        alignment.edits,
                    )
                )
        yield passages


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of tuples."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def to_record_batches(batches):
        for rows in func(batches):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, struct_type))

    return df.mapInArrow(to_record_batches, schema)

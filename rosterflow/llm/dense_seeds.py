"""Find matches by seeding on every word k-mer, with k small enough that every passage contains a seed.

Short seeds also match by chance and in boilerplate lines. Each seed therefore carries 16-bit fingerprints
of the surrounding words, and a pair is pruned only if these prove that no passage spans both seeds.
An edit breaks at most q of the q-grams, and any long passage contains one under twice the minimum length.

An exact-match run is checked once, at its first open (uncovered) seed. Where a text repeats one word, the
identical seeds are run-length encoded into one row and expanded only for sources with enough word overlap.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import arrays
from rosterflow.llm.chaining import (
    RESYNC_EDITS,
    Match,
    align_exactly,
    max_passage_edits,
)
from rosterflow.operators.skew import disable_broadcast
from rosterflow.scratch import materialize, self_cleaning

_MARKED = "doc_id LONG, text BINARY, words LONG"
_PACKED = "bucket LONG, seed BINARY, doc_id BINARY, start BINARY, before BINARY, repeats BINARY, is_open BINARY"
_PACKED_TYPES = {
    "seed": np.uint32,
    "doc_id": np.int64,
    "start": np.int32,
    "before": np.int16,
    "repeats": np.int8,
    "is_open": bool,
}
_SHARED = "seed LONG, doc_id LONG, start INT, before SHORT, repeats BYTE, is_open BOOLEAN, block INT, partners INT"
_CONTEXTS = f"{_SHARED}, context BINARY"
_MATCHES = "doc_id LONG, source_id LONG, shift LONG, start LONG, length LONG"

_WORDS_PER_BUCKET = 600_000
_BLOCK_OCCURRENCES = 10_000
_CONTEXTS_AT_ONCE = 5_000
_ENTRIES_AT_ONCE = 2**17
_PAIRS_AT_ONCE = 4_096
_REPEATS_PER_ROW = 64
_TABLE_BITS = 12
_LOT_FACTOR = 0x9E37
_ROUNDING = 1e-6

# A shuffle larger than both this and the text is split into passes, each of which frees its shuffle files.
_LEAST_PASS_BYTES = 256 * 1024**2
_PASS_BYTES_PER_WORD = 6

# Up to this many other occurrences, brute-force comparison is cheaper than an index lookup.
_FEW_SOURCES = 16

# Up to this many pairs, aligning them directly is cheaper than prefiltering.
_FEW_PAIRS = 4

# Chance word matches rarely save an alignment this many edits. Such pairs only take longer to reject.
_CHANCE_WORDS = 7


@dataclass(frozen=True)
class SimilarityBounds:
    """Search bounds derived from a passage's minimum length and identity."""

    min_words: int
    min_identity: float

    @property
    def seed_words(self) -> int:
        """The longest exact-match length guaranteed in every passage, wherever its edits fall."""
        sizes = range(self.min_words, self.reach + 1)
        return max(
            1,
            min(
                size // (int(size * (1 - self.min_identity) + _ROUNDING) + 1)
                for size in sizes
            ),
        )

    @property
    def reach(self) -> int:
        """The context radius: every passage has a valid subpassage within this many words of each of its seeds."""
        return 2 * self.min_words

    def intact_share(self, size: int) -> float:
        """Return r such that an n-word passage has at least ``n * r - (size - 1)`` unedited n-grams of this size."""
        return 1 - size * (1 - self.min_identity)


@dataclass(frozen=True)
class _Rows:
    """Rows of ``repeats`` identical seeds, sorted by seed, id and start.

    ``places`` holds the offset of each row's first seed in the fingerprint array ``marks``.
    """

    seeds: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    before: np.ndarray
    repeats: np.ndarray
    is_open: np.ndarray
    marks: np.ndarray
    places: np.ndarray
    reach: int

    @classmethod
    def of(cls, batch: pa.RecordBatch, reach: int) -> "_Rows":
        seeds, ids, starts, before, repeats, is_open = (
            np.asarray(batch[name]) for name in _PACKED_TYPES
        )
        fingerprints, offsets = _flatten_fingerprints(batch["context"])
        fingerprints = np.pad(fingerprints, (0, reach + _REPEATS_PER_ROW))
        positions = offsets[:-1] + reach
        return cls(
            seeds,
            ids,
            starts,
            before.view(np.uint16),
            repeats.astype(np.int64),
            is_open,
            fingerprints,
            positions,
            reach,
        )

    def windows(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` fingerprints starting at each position."""
        return np.lib.stride_tricks.sliding_window_view(self.marks, width)[positions]

    def around(self, positions: np.ndarray) -> np.ndarray:
        """Return the fingerprints within ``reach`` of each seed position."""
        return self.windows(positions - self.reach, 2 * self.reach)

    def contexts(self, rows: np.ndarray) -> np.ndarray:
        """Return the fingerprints within ``reach`` of any seed in each row, zero-padded to equal width."""
        extra = self.repeats[rows].max(initial=1) - 1
        contexts = self.windows(self.places[rows] - self.reach, 2 * self.reach + extra)
        contexts[:, 2 * self.reach :] *= np.arange(extra) < self.repeats[rows, None] - 1
        return contexts


@self_cleaning
def dense_matches(
    texts: DataFrame, covered: DataFrame, likeness: SimilarityBounds
) -> DataFrame:
    """Find the exact-match runs that belong to a passage, comparing each text with all earlier ones.

    Of the runs starting at a seed, the longest is returned, with its earliest source.
    Seeds within a ``covered`` word range (``doc_id``, ``low``, ``high``) serve only as sources.
    """
    covered_ranges = disable_broadcast(_collect_by_document(covered, "low", "high"))
    fingerprinted = materialize(
        texts.mapInArrow(_fingerprint_words, _MARKED).join(
            covered_ranges, "doc_id", "left"
        )
    )
    total_words = fingerprinted.agg(F.sum("words")).first()[0] or 0

    def run_in_passes(
        run_pass: Callable[[int, int], DataFrame], size: int
    ) -> DataFrame:
        passes = size // max(_LEAST_PASS_BYTES, _PASS_BYTES_PER_WORD * total_words) + 1
        return reduce(
            DataFrame.union,
            [materialize(run_pass(turn, passes)) for turn in range(passes)],
        )

    def collect_shared_seeds(turn: int, passes: int) -> DataFrame:
        buckets = total_words // (passes * _WORDS_PER_BUCKET) + 1
        pack = partial(
            _pack_seeds,
            size=likeness.seed_words,
            buckets=buckets,
            turn=turn,
            passes=passes,
        )
        packed = (
            fingerprinted.mapInArrow(pack, _PACKED)
            .repartition(buckets, "bucket")
            .sortWithinPartitions("bucket")
        )
        return packed.mapInArrow(
            partial(_find_shared_seeds, block_size=_BLOCK_OCCURRENCES), _SHARED
        )

    shared = run_in_passes(
        collect_shared_seeds,
        total_words * sum(np.dtype(dtype).itemsize for dtype in _PACKED_TYPES.values()),
    )

    def match_seeds(turn: int, passes: int) -> DataFrame:
        seeds = _collect_by_document(
            shared.where(F.col("seed") % passes == turn), *shared.drop("doc_id").columns
        )
        return (
            fingerprinted.select("doc_id", "text")
            .join(disable_broadcast(seeds), "doc_id")
            .mapInArrow(partial(_extract_contexts, reach=likeness.reach), _CONTEXTS)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
            .withColumn(
                "seed",
                F.xxhash64(
                    "seed", F.least("block", "other"), F.greatest("block", "other")
                ),
            )
            .drop("other", "block", "partners")
            .repartition("seed")
            .sortWithinPartitions("seed", "doc_id", "start")
            .mapInArrow(partial(_find_matches, likeness=likeness), _MATCHES)
        )

    return run_in_passes(
        match_seeds,
        (shared.agg(F.sum("partners")).first()[0] or 0) * 4 * likeness.reach,
    )


def _collect_by_document(df: DataFrame, *columns: str) -> DataFrame:
    grouped = df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*columns)).alias("listed")
    )
    return grouped.select(
        "doc_id", *(F.col("listed")[name].alias(name) for name in columns)
    )


def _fingerprint_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace every word of each text with a nonzero 16-bit fingerprint."""
    for batch in arrays.rebatch_by_text_size(batches):
        words = arrays.Words.of(batch["text"], lower=True)
        fingerprints = (words.hashes() % 0xFFFF + 1).astype(np.uint16)
        text = arrays.to_binary_array(fingerprints.view(np.uint8), 2 * words.bounds)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": text, "words": words.counts}
        )


def _flatten_fingerprints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(column)
    return data.view(np.uint16), offsets // 2


def _pack_seeds(
    batches: Iterator[pa.RecordBatch], size: int, buckets: int, turn: int, passes: int
) -> Iterator[pa.RecordBatch]:
    """Pack the seeds of pass ``turn`` into one row of arrays per bucket and text batch.

    A seed is open unless it is covered. ``before`` is the preceding fingerprint: two seeds that share it
    continue an earlier run. It is the sentinel 0, which never matches, at the start of a text, of a range
    of open seeds, or of a repeated-word sequence.
    """
    for batch in arrays.rebatch_by_text_size(batches):
        fingerprints, offsets = _flatten_fingerprints(batch["text"])
        if len(fingerprints) < size:
            continue
        lows, highs = (batch[name].flatten().to_numpy() for name in ("low", "high"))
        doc_offsets = np.repeat(
            offsets[:-1], batch["low"].value_lengths().fill_null(0).to_numpy()
        )
        is_open = np.ones(len(fingerprints), bool)
        is_open[arrays.concat_ranges(doc_offsets + lows, highs - lows - size + 1)] = (
            False
        )
        positions = _seed_positions_for_pass(fingerprints, offsets, size, turn, passes)
        rows = arrays.parent_indices(np.diff(np.searchsorted(positions, offsets)))
        seeds = arrays.mix64(arrays.ngram_hashes(fingerprints, size)[positions])
        run_starts, repeats = _run_length_encode_seeds(
            positions, seeds, rows, is_open[positions]
        )
        bucket = ((seeds[run_starts] >> 32) * buckets >> 32).view(
            np.int64
        ) + turn * buckets
        sorted_keys = np.sort(bucket << 32 | np.arange(len(run_starts)))
        bucket = sorted_keys >> 32
        order = sorted_keys & 0xFFFFFFFF
        run_starts = run_starts[order]
        repeats = repeats[order]
        positions = positions[run_starts]
        rows = rows[run_starts]
        seeds = seeds[run_starts]
        starts = positions - offsets[rows]
        before = fingerprints[positions - 1]
        before[
            (starts == 0)
            | (is_open[positions] > is_open[positions - 1])
            | (repeats > 1) & (before != fingerprints[positions])
        ] = 0
        columns = (
            seeds,
            batch["doc_id"].to_numpy()[rows],
            starts,
            before,
            repeats,
            is_open[positions],
        )
        offsets = arrays.run_offsets(bucket)
        packed = {"bucket": bucket[offsets[:-1]]}
        for (name, dtype), column in zip(_PACKED_TYPES.items(), columns):
            values = column.astype(dtype, copy=False)
            packed[name] = arrays.to_binary_array(
                values.view(np.uint8), offsets * values.itemsize
            )
        yield pa.record_batch(packed)


def _seed_positions_for_pass(
    fingerprints: np.ndarray, offsets: np.ndarray, size: int, turn: int, passes: int
) -> np.ndarray:
    """Return the seed positions for one pass. Every pass scans all words, so a cheap 16-bit hash partitions them."""
    hashes = fingerprints[: len(fingerprints) - size + 1]
    for i in range(1, size):
        hashes = hashes * _LOT_FACTOR + fingerprints[i : i + len(hashes)]
    is_selected = np.zeros(len(fingerprints), bool)
    is_selected[: len(hashes)] = (hashes >= (turn << 16) // passes) & (
        hashes < (turn + 1 << 16) // passes
    )
    tail_lengths = np.minimum(np.diff(offsets), size - 1)
    is_selected[arrays.concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return np.flatnonzero(is_selected)


def _run_length_encode_seeds(
    positions: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive seeds that are equal in all columns.

    Runs longer than ``_REPEATS_PER_ROW`` are split.
    """
    offsets = arrays.run_offsets(positions - np.arange(len(positions)), *columns)
    long_runs = np.flatnonzero(np.diff(offsets) > _REPEATS_PER_ROW)
    num_splits = (offsets[long_runs + 1] - offsets[long_runs] - 1) // _REPEATS_PER_ROW
    steps = arrays.concat_ranges(np.ones_like(num_splits), num_splits)
    long_runs = np.repeat(long_runs, num_splits)
    offsets = np.insert(
        offsets, long_runs + 1, offsets[long_runs] + _REPEATS_PER_ROW * steps
    )
    return offsets[:-1], np.diff(offsets)


def _find_shared_seeds(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds that can start an open run with an earlier document, up to their last open occurrence."""
    for batch in arrays.rebatch_by_key(batches, "bucket", 16):
        columns = {
            name: arrays.flatten_bytes(batch[name])[0].view(dtype)
            for name, dtype in _PACKED_TYPES.items()
        }
        sizes = np.diff(arrays.flatten_bytes(batch["is_open"])[1])
        seeds = columns["seed"] = (
            np.repeat(batch["bucket"].to_numpy(), sizes) << 32 | columns["seed"]
        )
        order = np.argsort(seeds)
        counts = np.diff(arrays.run_offsets(seeds[order]))
        order, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
        ids, before, is_open = (
            columns[name][order] for name in ("doc_id", "before", "is_open")
        )
        group_starts = arrays.lengths_to_offsets(counts)[:-1]
        groups = arrays.parent_indices(counts)
        first_id = np.minimum.reduceat(ids, group_starts)
        last_id = np.maximum.reduceat(
            np.where(is_open, ids, first_id[groups]), group_starts
        )
        can_start_run = np.logical_or.reduceat(
            (before == 0) | (before != before[group_starts][groups]), group_starts
        )
        order = order[
            (can_start_run & (first_id < last_id))[groups] & (ids <= last_id[groups])
        ]
        shared = {name: column[order] for name, column in columns.items()}
        yield pa.record_batch(
            shared
            | _split_hot_seeds(
                shared["seed"], shared["doc_id"], shared["before"], block_size
            )
        )


def _split_hot_seeds(
    seeds: np.ndarray, ids: np.ndarray, before: np.ndarray, size: int
) -> dict[str, np.ndarray]:
    """Salt hot seeds into blocks by document. Each ``block`` is paired with each of the first ``partners`` blocks.

    Occurrences with the most common preceding word need no comparison with each other, so their blocks come last.
    """
    block = np.zeros(len(seeds), np.int32)
    partners = np.ones(len(seeds), np.int32)
    offsets = arrays.run_offsets(seeds)
    for hot_group in np.flatnonzero(np.diff(offsets) > size):
        rows = slice(offsets[hot_group], offsets[hot_group + 1])
        fingerprints = before[rows].view(np.uint16)
        hashes = arrays.mix64(ids[rows].view(np.uint64)).view(np.int64)
        is_common = (fingerprints == np.bincount(fingerprints).argmax()) & (
            fingerprints > 0
        )
        common_blocks, other_blocks = (
            -(-np.count_nonzero(mask) // size) for mask in (is_common, ~is_common)
        )
        block[rows] = np.where(
            is_common,
            other_blocks + hashes % max(common_blocks, 1),
            hashes % max(other_blocks, 1),
        )
        partners[rows] = np.where(is_common, other_blocks, other_blocks + common_blocks)
    return {"block": block, "partners": np.maximum(partners, 1)}


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Attach the fingerprints of the surrounding words to each seed row, zero-padded at text boundaries."""
    for batch in arrays.rebatch_by_text_size(batches):
        fingerprints, offsets = _flatten_fingerprints(batch["text"])
        padded = np.insert(fingerprints, np.repeat(offsets, reach), 0).view(np.uint8)
        rows = arrays.parent_indices(batch["start"].value_lengths().to_numpy())
        names = [*_PACKED_TYPES, "block", "partners"]
        seeds = pa.record_batch(
            {
                name: (
                    batch[name].take(rows)
                    if name == "doc_id"
                    else batch[name].flatten()
                )
                for name in names
            }
        )
        starts = 2 * (offsets[rows] + reach * rows + seeds["start"].to_numpy())
        sizes = 2 * (2 * reach - 1 + seeds["repeats"].to_numpy().astype(np.int64))
        for chunk in arrays.split_by_size(sizes):
            yield seeds[chunk].append_column(
                "context",
                arrays.extract_byte_ranges(padded, starts[chunk], sizes[chunk]),
            )


def _find_matches(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityBounds
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(batches, "seed", _CONTEXTS_AT_ONCE):
        rows = _Rows.of(batch, likeness.reach)
        if runs := list(_find_aligned_runs(rows, likeness)):
            *positions, lengths = np.array(runs).T
            pairs = np.searchsorted(rows.places, positions, "right") - 1
            starts, source_starts = rows.starts[pairs] + positions - rows.places[pairs]
            columns = [*rows.ids[pairs], source_starts - starts, starts, lengths]
            yield pa.record_batch(
                columns, ["doc_id", "source_id", "shift", "start", "length"]
            )


def _find_aligned_runs(
    rows: _Rows, likeness: SimilarityBounds
) -> Iterator[tuple[int, int, int]]:
    """Yield the target position, source position and length of each seed's longest run within a passage."""
    # Once a seed is matched to a passage, only a longer run can improve the result.
    best_lengths = np.zeros(len(rows.marks), np.int32)
    for pairs in _generate_candidate_pairs(rows, likeness):
        for batch in (
            batch
            for seeds in _generate_seed_pairs(rows, pairs, likeness)
            for batch in _batch_longest_first(rows, *seeds)
        ):
            chunks = _chunk_pairs(batch[:, batch[2] > best_lengths[batch[0]]])
            batch = np.hstack(
                [
                    batch[:, :0],
                    *(runs[:, _may_extend(rows, *runs, likeness)] for runs in chunks),
                ]
            )
            for candidates in _chunk_pairs(batch):
                candidates = candidates[:, candidates[2] > best_lengths[candidates[0]]]
                if candidates.shape[1] > _FEW_PAIRS:
                    candidates = candidates[
                        :, _may_align(*rows.around(candidates[:2]), likeness)
                    ]
                for target, source, length in candidates.T:
                    if length > best_lengths[target] and _has_seed_alignment(
                        rows.around(target), rows.around(source), likeness
                    ):
                        run = best_lengths[target : target + length]
                        np.maximum(run, np.arange(length, 0, -1), out=run)
                        yield target, source, length


def _chunk_pairs(pairs: np.ndarray) -> Iterator[np.ndarray]:
    return (
        pairs[..., start : start + _PAIRS_AT_ONCE]
        for start in range(0, pairs.shape[-1], _PAIRS_AT_ONCE)
    )


def _generate_seed_pairs(
    rows: _Rows, pairs: np.ndarray, likeness: SimilarityBounds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the target row and both positions of each run that starts in a row pair and has an earlier source."""
    pairs = pairs[:, rows.ids[pairs[0]] > rows.ids[pairs[1]]]
    is_single_seed = rows.repeats[pairs].max(axis=0) == 1
    repeat_pairs = (
        chunk[:, _has_min_overlap(rows, *chunk, likeness)]
        for chunk in _chunk_pairs(pairs[:, ~is_single_seed])
    )
    pairs = np.hstack([pairs[:, is_single_seed], *repeat_pairs])
    counts = rows.repeats[pairs].sum(axis=0) - 1
    for chunk in arrays.split_by_size(counts, 2 * _ENTRIES_AT_ONCE):
        # Each alignment diagonal of two repeated-word sequences starts at the first seed of one of them.
        shifts = arrays.concat_ranges(1 - rows.repeats[pairs[0, chunk]], counts[chunk])
        target, source = np.repeat(pairs[:, chunk], counts[chunk], axis=1)
        positions = np.stack(
            [
                rows.places[target] - np.minimum(shifts, 0),
                rows.places[source] + np.maximum(shifts, 0),
            ]
        )
        before = np.where(shifts < 0, rows.marks[positions[0] - 1], rows.before[target])
        is_run_start = (before == 0) | (before != rows.marks[positions[1] - 1])
        if is_run_start.any():
            yield target[is_run_start], positions[:, is_run_start]


def _batch_longest_first(
    rows: _Rows, target_rows: np.ndarray, positions: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield positions and run lengths in batches of increasing size, with each row's longest run first."""

    def compute_run_lengths(chunk: np.ndarray) -> np.ndarray:
        target, source = rows.windows(chunk, rows.reach + 1)
        target[:, -1] = 0
        return ((target != source) | (target == 0)).argmax(axis=1)

    lengths = np.concatenate(
        [compute_run_lengths(chunk) for chunk in _chunk_pairs(positions)]
    )
    order = np.argsort(
        (target_rows * (rows.reach + 1) - lengths) * len(rows.marks) + positions[1],
        kind="stable",
    )
    runs = np.vstack([positions, lengths])
    counts = np.diff(arrays.run_offsets(target_rows[order]))
    starts = arrays.lengths_to_offsets(counts)[:-1]
    size = _FEW_PAIRS
    while len(counts):
        yield runs[:, order[arrays.concat_ranges(starts, np.minimum(counts, size))]]
        starts = starts[counts > size] + size
        counts = counts[counts > size] - size
        size = 4 * size


def _has_seed_alignment(
    target: np.ndarray, source: np.ndarray, likeness: SimilarityBounds
) -> bool:
    seed = Match(
        *(
            int(np.count_nonzero(context[: likeness.reach]))
            for context in (target, source)
        ),
        1,
    )
    texts = (context[context > 0].tolist() for context in (target, source))
    passages = align_exactly(*texts, [seed], likeness.min_words, likeness.min_identity)
    return any(passage.start <= seed.start < passage.end for passage in passages)


def _may_extend(
    rows: _Rows,
    target: np.ndarray,
    source: np.ndarray,
    lengths: np.ndarray,
    likeness: SimilarityBounds,
) -> np.ndarray:
    """Return False for runs ruled out by their flanking words. This is a cheap prefilter for ``_may_align``."""
    max_edit_rate = 1 - likeness.min_identity
    max_edits = max_passage_edits(likeness.min_words, likeness.min_identity)
    size = min(likeness.reach, max_edits + _CHANCE_WORDS)
    target, source = (
        np.vstack(
            [
                rows.windows(starts - size, size)[:, ::-1],
                rows.windows(starts + lengths, size),
            ]
        ).T.copy()
        for starts in (target, source)
    )
    costs, boundary_costs = _extension_costs(
        target, np.maximum(source, 1), max_edit_rate
    )
    is_candidate = np.logical_or(*np.split(boundary_costs <= max_edits, 2))
    word_counts = np.arange(size + 1, dtype=costs.dtype)[:, None]
    matching_words = sum(
        np.split((word_counts - np.minimum(costs, word_counts)).max(axis=0), 2), lengths
    )
    borderline = np.flatnonzero(
        ~is_candidate
        & (matching_words >= likeness.min_words * likeness.min_identity - _ROUNDING)
    )
    left, right = (
        max_edit_rate * word_counts - side[:, borderline]
        for side in np.hsplit(costs, 2)
    )
    right = np.vstack(
        [
            np.maximum.accumulate(right[::-1])[::-1],
            np.full((1, len(borderline)), -np.inf),
        ]
    )
    right = np.take_along_axis(
        right,
        np.clip(likeness.min_words - lengths[borderline] - word_counts, 0, size + 1),
        axis=0,
    )
    is_candidate[borderline] = (left + right).max(axis=0) + max_edit_rate * lengths[
        borderline
    ] >= -_ROUNDING
    return is_candidate


def _extension_costs(
    target: np.ndarray, source: np.ndarray, max_edit_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return two lower bounds on the cost of aligning column prefixes, computing edit distances by antidiagonal.

    The first applies to alignments ending in a matching word at each ``target`` prefix length, minus the
    extra edits that ``max_edit_rate`` allows a longer source. The second applies to those extending past the window.
    """
    size = len(target)
    dtype = np.min_scalar_type(4 * len(target))
    prev2, prev, edits = np.zeros((3, size + 1, target.shape[1]), dtype)
    costs = np.full(edits.shape, np.iinfo(dtype).max, dtype)
    boundary_costs = np.full(target.shape[1], size, dtype)
    costs[0], prev[:2] = 0, 1
    allowances = np.ceil(
        max_edit_rate * np.maximum(np.arange(size, -size - 1, -1), 0) - _ROUNDING
    ).astype(dtype)[:, None]
    for antidiag in range(2, 2 * size + 1):
        low = max(1, antidiag - size)
        high = min(size, antidiag - 1)
        above = slice(low - 1, high)
        current = slice(low, high + 1)
        mismatches = (
            (target[above] != source[antidiag - high - 1 : antidiag - low][::-1])
            .view(np.uint8)
            .astype(dtype, copy=False)
        )
        cells = np.minimum(prev[above], prev[current], out=edits[current])
        cells += 1
        np.minimum(cells, np.add(prev2[above], mismatches, out=prev2[above]), out=cells)
        # Negating an unsigned 1 sets all bits, so ending on a mismatch gets the maximum cost.
        end_costs = np.subtract(
            cells,
            allowances[size - antidiag + 2 * low :: 2][: len(cells)],
            out=prev2[above],
        )
        end_costs |= np.negative(mismatches, out=mismatches)
        np.minimum(costs[current], end_costs, out=costs[current])
        if antidiag <= size:
            edits[0] = edits[antidiag] = antidiag
        else:
            boundary_costs = np.minimum(boundary_costs, np.minimum(cells[0], cells[-1]))
        prev2, prev, edits = prev, edits, prev2
    return costs, boundary_costs


def _may_align(
    target: np.ndarray, source: np.ndarray, likeness: SimilarityBounds
) -> np.ndarray:
    """Return False for pairs ruled out by banded edit distance, extending all pairs at once in both directions."""
    reach = likeness.reach
    max_edit_rate = 1 - likeness.min_identity
    band = min(reach, max_passage_edits(likeness.min_words, likeness.min_identity))
    target, source = (
        np.vstack([side[:, reach - 1 :: -1], side[:, reach:]]).T.copy()
        for side in (target, source)
    )
    source = np.pad(source, ((band, band), (0, 0)))
    shifts = np.arange(-band, band + 1)[:, None]
    dtype = np.min_scalar_type(reach + 3 * band + 1)
    edits = np.abs(shifts).astype(dtype).repeat(target.shape[1], axis=1)
    was_equal = np.zeros(edits.shape, bool)
    last_end = np.zeros(target.shape[1], int)
    # Remaining edit budget for each extension length.
    slack = np.full((reach + 1, target.shape[1]), -np.inf)
    slack[0], sides = 0, np.arange(target.shape[1])
    for i in range(reach):
        if i % 8 == 4:
            active = np.flatnonzero((edits.min(axis=0) <= band) & (target[i] > 0))
            if not len(active):
                break
            tables = target, source, edits, was_equal, last_end, sides
            target, source, edits, was_equal, last_end, sides = (
                table.take(active, axis=-1) for table in tables
            )
        is_equal = (source[i : i + 2 * band + 1] == target[i]) & (target[i] > 0)
        prev_edits, edits = edits, edits + ~is_equal
        np.minimum(edits[:-1], prev_edits[1:] + 1, out=edits[:-1])
        for step in (2**power for power in range((2 * band).bit_length())):
            np.minimum(edits[step:], edits[:-step] + step, out=edits[step:])
        is_end = (
            is_equal & (was_equal | (i - last_end <= RESYNC_EDITS)) & (edits <= band)
        )
        diagonals, pairs = np.divmod(np.flatnonzero(is_end), target.shape[1])
        longer_lengths = i + 1 + np.maximum(diagonals - band, 0)
        np.maximum.at(
            slack[i + 1],
            sides[pairs],
            max_edit_rate * longer_lengths - edits[diagonals, pairs],
        )
        was_equal, last_end[pairs] = is_equal, i + 1
    left, right = np.hsplit(
        np.maximum.accumulate(slack[::-1])[::-1][: likeness.min_words + 1], 2
    )
    return (left + right[::-1]).max(axis=0) >= -_ROUNDING


def _generate_candidate_pairs(
    rows: _Rows, likeness: SimilarityBounds
) -> Iterator[np.ndarray]:
    """Yield candidate row pairs, including each open row with every occurrence that could be its source."""
    group_offsets = arrays.run_offsets(rows.seeds)
    group_sizes = np.diff(group_offsets)
    group = arrays.parent_indices(group_sizes)
    # Sort by preceding fingerprint so occurrences that only continue a row's runs are contiguous and can be skipped.
    order = np.argsort(group << 16 | rows.before)
    before_offsets = arrays.run_offsets(group, rows.before[order])
    skip_starts, skip_counts = np.empty((2, len(order)), np.int64)
    skip_starts[order], skip_counts[order] = np.repeat(
        [before_offsets[:-1], np.diff(before_offsets)], np.diff(before_offsets), axis=1
    )
    skip_counts[rows.before == 0] = 0
    doc_offsets = arrays.run_offsets(group, rows.ids)
    num_earlier = (
        np.repeat(doc_offsets[:-1], np.diff(doc_offsets)) - group_offsets[group]
    ) * rows.is_open
    num_sources = np.minimum(num_earlier, group_sizes[group] - skip_counts)

    def generate_all_pairs(targets: np.ndarray) -> Iterator[np.ndarray]:
        for batch in (
            targets[chunk]
            for chunk in arrays.split_by_size(num_sources[targets], _ENTRIES_AT_ONCE)
        ):
            target_rows = np.repeat(batch, num_sources[batch])
            sources = arrays.concat_ranges(
                group_offsets[group[batch]], num_sources[batch]
            )
            filtered_sources = order[
                sources
                + skip_counts[target_rows] * (sources >= skip_starts[target_rows])
            ]
            yield np.stack(
                [
                    target_rows,
                    np.where(
                        (num_sources < num_earlier)[target_rows],
                        filtered_sources,
                        sources,
                    ),
                ]
            )

    targets = np.flatnonzero(num_sources)
    # When a context is mostly boilerplate, a rare unigram may be a better probe than a bigram.
    for size in range(min(2, likeness.seed_words), 0, -1):
        needs_index = (
            np.bincount(group[targets], num_sources[targets], len(group_sizes))
            > _FEW_SOURCES * group_sizes // 2
        )[group]
        yield from generate_all_pairs(targets[~needs_index[targets]])
        indexed_rows, targets = (
            np.flatnonzero(needs_index),
            targets[needs_index[targets]],
        )
        if not len(targets):
            return
        contexts = rows.contexts(indexed_rows)
        target_indices = np.searchsorted(indexed_rows, targets)
        in_text = _valid_ngram_mask(contexts, size)
        postings, starts, counts = _build_ngram_index(
            _hash_context_ngrams(contexts, size)
            + rows.seeds[indexed_rows, None].view(np.uint64),
            in_text,
        )
        starts = starts[target_indices]
        counts, is_exhaustive = _select_rarest_ngrams(
            counts[target_indices],
            in_text[target_indices],
            rows.repeats[targets],
            size,
            likeness,
        )
        counts *= starts >= 0
        totals = counts.sum(axis=1)
        use_index = is_exhaustive & (totals <= num_sources[targets] // size**2)
        probe_rows = np.flatnonzero(use_index & (totals > 0))
        for batch in (
            probe_rows[chunk]
            for chunk in arrays.split_by_size(totals[probe_rows], _ENTRIES_AT_ONCE)
        ):
            sources = indexed_rows[
                postings[
                    arrays.concat_ranges(starts[batch].ravel(), counts[batch].ravel())
                ]
            ]
            pairs = np.sort(
                np.repeat(targets[batch], totals[batch]) * len(order) + sources
            )
            yield np.stack(np.divmod(pairs[arrays.run_offsets(pairs)[:-1]], len(order)))
        targets = targets[~use_index]
    yield from generate_all_pairs(targets)


def _build_ngram_index(
    ngrams: np.ndarray, in_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index from n-grams to the rows that contain them.

    Return the postings and, for every cell, the start and count of its postings from earlier rows.
    The start is -1 if the n-gram already appeared in the same row or occurs only once overall.
    """
    shape = ngrams.shape
    bits = ngrams.size.bit_length()
    index = ngrams[in_text].view(np.int64)
    del ngrams
    index &= -(2**bits)
    index |= np.flatnonzero(in_text)
    index.sort()
    is_duplicate = (index[1:] ^ index[:-1]).view(np.uint64) < 2**bits
    index = index[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    offsets = arrays.run_offsets(index >> bits)
    postings = np.empty(len(index), np.int32)
    num_postings = 0
    starts = np.full(in_text.size, -1, np.int32)
    counts = np.zeros(in_text.size, np.int32)
    for chunk in arrays.split_by_size(np.diff(offsets), _ENTRIES_AT_ONCE):
        batch = index[offsets[chunk.start] : offsets[chunk.stop]]
        keys, cells = batch >> bits, batch & (2**bits - 1)
        rows = cells // shape[1]
        entry_offsets = arrays.run_offsets(keys, rows)
        key_offsets = arrays.run_offsets(keys[entry_offsets[:-1]])
        key_starts = np.repeat(key_offsets[:-1], np.diff(key_offsets))
        starts[cells[entry_offsets[:-1]]] = num_postings + key_starts
        counts[cells] = np.repeat(
            np.arange(len(key_starts)) - key_starts, np.diff(entry_offsets)
        )
        postings[num_postings : num_postings + len(key_starts)] = rows[
            entry_offsets[:-1]
        ]
        num_postings += len(key_starts)
    return postings[:num_postings], starts.reshape(shape), counts.reshape(shape)


def _select_rarest_ngrams(
    counts: np.ndarray,
    in_text: np.ndarray,
    repeats: np.ndarray,
    size: int,
    likeness: SimilarityBounds,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts of each row's rarest n-grams (0 for the rest), and whether a source must contain one of them.

    The rest are too few to form a passage on their own. At very low identity, a source may share no n-gram at all.
    """
    limits = np.zeros(len(counts), counts.dtype)
    rows = np.arange(len(counts))
    limit = 0
    max_count = counts.max()
    while len(
        rows := rows[
            _has_enough_shared_ngrams(
                counts[rows] > limit, in_text[rows], repeats[rows], size, likeness
            )
        ]
    ):
        if limit >= max_count:
            break
        limits[rows] = limit = 3 * limit + 1
    return counts * (counts <= limits[:, None]), ~np.isin(np.arange(len(counts)), rows)


def _hash_context_ngrams(contexts: np.ndarray, size: int) -> np.ndarray:
    hashes = arrays.ngram_hashes(np.pad(contexts.ravel(), (0, size - 1)), size)
    return hashes.reshape(contexts.shape)[:, : contexts.shape[1] - size + 1]


def _valid_ngram_mask(contexts: np.ndarray, size: int) -> np.ndarray:
    return (contexts[:, size - 1 :] > 0) & (
        contexts[:, : contexts.shape[1] - size + 1] > 0
    )


def _has_min_overlap(
    rows: _Rows, target: np.ndarray, source: np.ndarray, likeness: SimilarityBounds
) -> np.ndarray:
    """Check, for each row pair, whether the source contains enough words of some target span to form a passage."""
    table_offsets = np.arange(len(target))[:, None] << _TABLE_BITS
    slot_mask = 2**_TABLE_BITS - 1
    table = np.zeros(len(target) << _TABLE_BITS, bool)
    contexts = rows.contexts(target)
    table[table_offsets + (rows.contexts(source) & slot_mask)] = True
    return _has_enough_shared_ngrams(
        table[table_offsets + (contexts & slot_mask)],
        contexts > 0,
        rows.repeats[target],
        1,
        likeness,
    )


def _has_enough_shared_ngrams(
    is_shared: np.ndarray,
    in_text: np.ndarray,
    repeats: np.ndarray,
    size: int,
    likeness: SimilarityBounds,
) -> np.ndarray:
    """Check, for each context, whether a span through one of its seeds has enough shared n-grams for a passage."""
    intact_ratio = likeness.intact_share(size)
    min_ngrams = likeness.min_words - size + 1
    seed_pos = likeness.reach
    is_candidate = (
        np.count_nonzero(is_shared & in_text, axis=1)
        >= likeness.min_words * intact_ratio - size + 1 - _ROUNDING
    )
    width = is_shared.shape[1]
    for rows in _chunk_pairs(np.flatnonzero(is_candidate)):
        prefix_sums = np.zeros((len(rows), width + 1))
        np.cumsum(
            np.where(in_text[rows], is_shared[rows] - intact_ratio, -2 * seed_pos),
            axis=1,
            out=prefix_sums[:, 1:],
        )
        # A passage starts and ends with a matching word, but not necessarily with a longer matching n-gram.
        is_endpoint = is_shared[rows] | (size > 1)
        can_start = is_endpoint & (np.arange(width) < seed_pos + repeats[rows, None])
        prefix_mins = np.minimum.accumulate(
            np.where(can_start, prefix_sums[:, :-1], np.inf)[
                :, : width - min_ngrams + 1
            ],
            axis=1,
        )
        span_scores = (
            prefix_sums[:, seed_pos + 1 :] - prefix_mins[:, seed_pos + 1 - min_ngrams :]
        )
        is_candidate[rows] = (
            is_endpoint[:, seed_pos:]
            & (span_scores >= (size - 1) * (intact_ratio - 1) - _ROUNDING)
        ).any(axis=1)
    return is_candidate

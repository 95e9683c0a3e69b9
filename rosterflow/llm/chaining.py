"""Collinear chaining and alignment of the matches between two texts. All positions are word offsets."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, product
from math import ceil, inf
from typing import NamedTuple

# Gap penalty per word between two matches, applied in each text. A matched word scores 1.
_GAP_COST = 0.1

# An alignment extends past its matches if the texts resynchronize for this many words after a few edits.
_RESYNC_WORDS = 3
RESYNC_EDITS = 4
_RESYNC_SKIPS = sorted(
    product(range(RESYNC_EDITS + 1), repeat=2),
    key=lambda skips: (max(skips), -min(skips)),
)[1:]


class Match(NamedTuple):
    """A matching span in the later text, with its start position in the earlier (source) text."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """A pair of aligned spans and the number of word-level edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class FenwickMaxima:
    """Fenwick tree for O(log n) prefix-maximum queries. Stored values can only increase."""

    def __init__(self, size: int, lowest):
        self._tree = [lowest] * (size + 1)

    def offer(self, index: int, value) -> None:
        """Update the entry at the 1-based ``index`` if ``value`` is larger."""
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def best(self, prefix_length: int):
        """Return the maximum of the first ``prefix_length`` entries."""
        maximum = self._tree[0]
        while prefix_length:
            maximum = max(maximum, self._tree[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return maximum


def build_chains(matches: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition the matches into collinear chains, yielding the highest-scoring first.

    A chain is split wherever the gap between two matches exceeds ``max_gap`` words.
    """
    scores, predecessors = score_chains(matches)
    unvisited = set(range(len(matches)))
    for index in sorted(unvisited, key=lambda i: -scores[i]):
        chain = []
        while index in unvisited:
            unvisited.remove(index)
            match, index = matches[index], predecessors[index]
            if (
                chain
                and max(
                    chain[-1].start - match.end,
                    chain[-1].source_start - match.source_end,
                )
                > max_gap
            ):
                yield chain[::-1]
                chain = []
            chain.append(match)
        if chain:
            yield chain[::-1]


def score_chains(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and each predecessor index (-1 if none).

    A sweep over the later text adds each match, once it ends, to a Fenwick tree indexed by source end
    position. Gap penalties are linear, so each match's share of the penalty is stored with its score.
    """
    source_ends = sorted(match.source_end for match in matches)
    tree = FenwickMaxima(len(matches), (-inf, -1))
    scores = [float(match.length) for match in matches]
    predecessors = [-1] * len(matches)
    events = [(match.end, False, index) for index, match in enumerate(matches)]
    events += [(match.start, True, index) for index, match in enumerate(matches)]
    for pos, is_start, index in sorted(events):
        match = matches[index]
        if is_start:
            value, predecessor = tree.best(
                bisect_right(source_ends, match.source_start)
            )
            if (gain := value - _GAP_COST * (pos + match.source_start)) > 0:
                scores[index], predecessors[index] = scores[index] + gain, predecessor
        else:
            value = scores[index] + _GAP_COST * (pos + match.source_end)
            tree.offer(bisect_right(source_ends, match.source_end), (value, index))
    return scores, predecessors


def align(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield a chain's passages that meet ``min_words`` and ``min_identity``, verified against the actual words.

    Identity is 1 - edits / length of the longer span. A span below the threshold is split at the gap with
    the most edits, so an exact match of ``min_words`` is never dropped because of dissimilar text around it.
    """
    runs = _find_exact_runs(words, source, chain)
    if not runs:
        return
    reversed_seed = Match(
        len(words) - runs[0].end, len(source) - runs[0].source_end, runs[0].length
    )
    left_runs = [
        Match(len(words) - run.end, len(source) - run.source_end, run.length)
        for run in _extend_greedily(words[::-1], source[::-1], reversed_seed)
    ]
    runs = [*reversed(left_runs), *runs, *_extend_greedily(words, source, runs[-1])]
    gap_edits = [_edits_between(words, source, *pair) for pair in zip(runs, runs[1:])]
    cumulative_edits = list(accumulate(gap_edits, initial=0))
    stack = [(0, len(runs) - 1)]
    while stack:
        low, high = stack.pop()
        first = runs[low]
        last = runs[high]
        edits = cumulative_edits[high] - cumulative_edits[low]
        if last.end - first.start < min_words:
            continue
        max_length = max(last.end - first.start, last.source_end - first.source_start)
        if (max_length - edits) / max_length >= min_identity:
            seed = Passage(
                first.start, last.end, first.source_start, last.source_end, edits
            )
            yield _extend_passage(words, source, seed, min_words, min_identity)
        else:
            split_index = max(range(low, high), key=gap_edits.__getitem__)
            stack += [(low, split_index), (split_index + 1, high)]


def align_exactly(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> list[Passage]:
    """Return the passages from ``align``, plus one for each uncovered match that extends to a valid passage.

    Greedy extension stops where edits are dense, so uncovered matches are extended along all diagonals.
    """
    passages = list(align(words, source, chain, min_words, min_identity))
    for run in _find_exact_runs(words, source, chain):
        if not any(
            passage.start <= run.start and run.end <= passage.end
            for passage in passages
        ):
            seed = Passage(run.start, run.end, run.source_start, run.source_end, 0)
            if passage := _extend_passage(words, source, seed, min_words, min_identity):
                passages.append(passage)
    return passages


def max_passage_edits(min_words: int, min_identity: float) -> int:
    """Return the edit budget for ``2 * min_words`` words. Any longer passage contains one of at most that length."""
    return ceil(2 * min_words * (1 - min_identity) / max(min_identity, 1 / min_words))


def _extend_passage(
    words: Sequence,
    source: Sequence,
    seed: Passage,
    min_words: int,
    min_identity: float,
) -> Passage | None:
    """Extend ``seed`` to the valid passage that maximizes matching words minus edits, or return None."""
    max_edits = max_passage_edits(min_words, min_identity)
    left_extensions = _find_extensions(
        words[: seed.start][::-1], source[: seed.source_start][::-1], max_edits
    )
    right_extensions = _find_extensions(
        words[seed.end :], source[seed.source_end :], max_edits
    )
    best, best_score = None, -inf
    for (left, source_left, left_edits), (right, source_right, right_edits) in product(
        left_extensions, right_extensions
    ):
        start = seed.start - left
        end = seed.end + right
        edits = seed.edits + left_edits + right_edits
        if (score := end - start - 2 * edits) <= best_score or end - start < min_words:
            continue
        source_start = seed.source_start - source_left
        source_end = seed.source_end + source_right
        max_length = max(end - start, source_end - source_start)
        if (max_length - edits) / max_length >= min_identity:
            best = Passage(start, end, source_start, source_end, edits)
            best_score = score
    return best


def _find_extensions(
    words: Sequence, source: Sequence, max_edits: int
) -> list[tuple[int, int, int]]:
    """Return ``(length, source_length, edits)`` for the furthest-reaching alignments that end in a match.

    A single matching word far past every other endpoint is skipped as noise: it would pad a short quote into a passage.
    """
    extensions = [(0, 0, 0)]
    for (edits, diagonal), pos in (
        sorted(_furthest_ends(words, source, max_edits).items())
        if words and source
        else ()
    ):
        is_run = (
            pos > 1
            and pos + diagonal > 1
            and words[pos - 2] == source[pos - 2 + diagonal]
        )
        for end, source_end, _ in reversed(extensions):
            if (
                is_run
                or 0 <= pos - 1 - end <= RESYNC_EDITS
                and 0 <= pos - 1 + diagonal - source_end <= RESYNC_EDITS
            ):
                extensions.append((pos, pos + diagonal, edits))
                break
    return extensions


def _furthest_ends(
    words: Sequence, source: Sequence, max_edits: int
) -> dict[tuple[int, int], int]:
    """Map ``(edits, diagonal)`` to the end of the last matching run with exactly that many edits, up to ``max_edits``.

    The edit distance matrix is banded to within ``max_edits`` of the main diagonal, with one bit per diagonal.
    """
    top_bit = 1 << 2 * max_edits
    band_mask = (2 << 2 * max_edits) - 1
    source_length = len(source)
    # Bitmask of each word's source positions, relative to the row where the word last entered the band.
    word_masks, empty_entry = {}, (-max_edits, 0)
    for pos, word in enumerate(source[:max_edits], -max_edits):
        row, bits = word_masks.get(word, empty_entry)
        word_masks[word] = pos, bits >> pos - row | top_bit
    minus_deltas = (2 << max_edits) - 1
    ends = {}
    plus_deltas = band_mask ^ minus_deltas
    edge_distance = max_edits + 1
    prev_match_mask = 0
    for pos in range(len(words) + 1):
        if pos + max_edits < source_length:
            row, bits = word_masks.get(word := source[pos + max_edits], empty_entry)
            word_masks[word] = pos, bits >> pos - row | top_bit
        row, bits = (
            word_masks.get(words[pos], empty_entry) if pos < len(words) else empty_entry
        )
        match_mask = bits >> pos - row
        ended_runs = prev_match_mask & ~match_mask
        prev_match_mask = match_mask
        while ended_runs:
            prefix = ended_runs ^ ended_runs - 1
            if (
                edits := edge_distance
                + (plus_deltas & prefix).bit_count()
                - (minus_deltas & prefix).bit_count()
            ) <= max_edits:
                ends[edits, prefix.bit_length() - 1 - max_edits] = pos
            ended_runs &= ended_runs - 1
        if edge_distance - minus_deltas.bit_count() > max_edits:
            break
        edge_distance += 1 + (plus_deltas & 1) - (minus_deltas & 1)
        plus_deltas, minus_deltas = _next_distance_row(
            match_mask, plus_deltas >> 1 | top_bit, minus_deltas >> 1, band_mask
        )
    return ends


def edit_distance(first: Sequence, second: Sequence) -> int:
    """Return the Levenshtein distance between two sequences."""
    word_masks, row_mask = {}, (1 << len(second)) - 1
    for pos, word in enumerate(second):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    plus_deltas, minus_deltas = row_mask, 0
    for word in first:
        plus_deltas, minus_deltas = _next_distance_row(
            word_masks.get(word, 0), plus_deltas, minus_deltas, row_mask
        )
    return len(first) + plus_deltas.bit_count() - minus_deltas.bit_count()


def _next_distance_row(
    match_mask: int, plus_deltas: int, minus_deltas: int, row_mask: int
) -> tuple[int, int]:
    """Compute the next row of the edit distance matrix as bit vectors of its +1 and -1 horizontal deltas.

    See Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic programming", 1999.
    """
    diag_zero = (
        ((match_mask & plus_deltas) + plus_deltas ^ plus_deltas)
        | match_mask
        | minus_deltas
    )
    vertical_plus = (minus_deltas | ~(diag_zero | plus_deltas)) << 1 | 1
    return (
        (plus_deltas & diag_zero) << 1 | ~(diag_zero | vertical_plus)
    ) & row_mask, vertical_plus & diag_zero & row_mask


def _find_maximal_match(
    words: Sequence, source: Sequence, start: int, source_start: int
) -> Match:
    """Extend a pair of matching words in both directions to a maximal exact match."""
    diagonal, end = source_start - start, start
    min_start = max(0, -diagonal)
    max_end = min(len(words), len(source) - diagonal)
    while start > min_start and words[start - 1] == source[start - 1 + diagonal]:
        start -= 1
    while end < max_end and words[end] == source[end + diagonal]:
        end += 1
    return Match(start, start + diagonal, end - start)


def _find_exact_runs(
    words: Sequence, source: Sequence, chain: Sequence[Match]
) -> list[Match]:
    runs = []
    for match in chain:
        pos = max(match.start, runs[-1].end if runs else 0)
        diagonal = match.source_start - match.start
        while pos < match.end:
            if words[pos] == source[pos + diagonal]:
                runs.append(_find_maximal_match(words, source, pos, pos + diagonal))
                pos = runs[-1].end
            else:
                pos += 1
    return runs


def _extend_greedily(words: Sequence, source: Sequence, run: Match) -> Iterator[Match]:
    """Greedily yield exact matches after ``run`` until the texts fail to resynchronize."""
    max_pos = len(words) - _RESYNC_WORDS
    max_source_pos = len(source) - _RESYNC_WORDS
    while (end := run.end) <= max_pos and (
        source_end := run.source_end
    ) <= max_source_pos:
        for skip, source_skip in _RESYNC_SKIPS:
            pos = end + skip
            source_pos = source_end + source_skip
            if (
                pos > max_pos
                or source_pos > max_source_pos
                or words[pos] != source[source_pos]
            ):
                continue
            if (
                words[pos : pos + _RESYNC_WORDS]
                == source[source_pos : source_pos + _RESYNC_WORDS]
            ):
                yield (run := _find_maximal_match(words, source, pos, source_pos))
                break
        else:
            return


def _edits_between(
    words: Sequence, source: Sequence, run: Match, next_run: Match
) -> int:
    gap = next_run.start - run.end
    source_gap = next_run.source_start - run.source_end
    if min(gap, source_gap) <= 0:
        return abs(gap - source_gap)
    return edit_distance(
        words[run.end : next_run.start], source[run.source_end : next_run.source_start]
    )

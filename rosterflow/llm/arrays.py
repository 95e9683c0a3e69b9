"""NumPy helpers for the work inside tasks. They treat a batch of texts as one flat array.

``bounds`` always lists where each row of a flat array starts, and ends with its length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterflow.llm.documents import WHITESPACE

# How much text a task unpacks at once. A longer text is taken alone, and whole.
SLICE_BYTES = 1024**2

# How much text shares one table of distinct words. More saves time and costs memory.
WORD_TABLE_BYTES = 12 * 1024**2

IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE.encode()))

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# So many windows fit the processor's cache.
_CACHED_WINDOWS = 2**15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive rows of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive rows, the number of its row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers in several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of whole numbers; 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[bounds])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs over which no column changes."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def sort_rows(values: np.ndarray, bounds: np.ndarray) -> None:
    """Sort each row in place."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()


def sorted_unique_rows(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row in order, and their bounds. The input is sorted in place."""
    sort_rows(values, bounds)
    firsts = run_offsets(parent_indices(np.diff(bounds)), values)[:-1]
    return values[firsts], np.searchsorted(firsts, bounds)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The rows as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and the bounds of a column of lists without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the bounds of a column of texts without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Several stretches of bytes as a column. They lie within the data, and may overlap."""
    view = memoryview(data)
    # ``pa.array`` never releases a memoryview, so a worker would keep each of them and the data behind it.
    joined = b"".join(
        [
            view[start:end]
            for start, end in zip(starts.tolist(), (starts + sizes).tolist())
        ]
    )
    return to_binary_array(np.frombuffer(joined, np.uint8), lengths_to_offsets(sizes))


def distinct(columns: list[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct values of several columns, and each column as places among them."""
    encoded = pa.concat_arrays(columns).dictionary_encode()
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy(), lengths_to_offsets(list(map(len, columns)))[1:-1]
    )


def split_by_size(sizes: np.ndarray, total: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut rows of the given sizes into stretches of about that total size."""
    cuts = run_offsets(lengths_to_offsets(sizes)[:-1] // total).tolist()
    return map(slice, cuts[:-1], cuts[1:])


def rebatch_arrays(
    columns: Iterable[pa.Array], total: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The same texts, in columns of about that many bytes."""
    return (
        texts[part]
        for texts in columns
        for part in split_by_size(pc.binary_length(texts), total)
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that hold about ``SLICE_BYTES`` of ``text``."""
    return (
        batch[part]
        for batch in batches
        for part in split_by_size(pc.binary_length(batch["text"]))
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by a numeric key, in batches of about ``rows`` rows that split no key."""
    held = []
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            last_group = int(run_offsets(part[key].to_numpy())[-2])
            if last_group or (held and held[-1][key][0] != part[key][0]):
                yield pa.concat_batches([*held, part[:last_group]])
                held = []
            held.append(part[last_group:])
    if held:
        yield pa.concat_batches(held)


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers, scrambled one to one."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for each window of ``length`` consecutive symbols."""
    hashes = symbols.astype(np.uint64) * _STEP
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(int(_FIRST_MIX), covered, 2**64))
            + hashes[step:]
        )
        covered += step
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of some texts: where each lies in ``data``, and the ``bounds`` of each text's words."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: np.ndarray = IS_WORD_BYTE,
        lower: bool = False,
    ) -> "Words":
        """Find the runs of word bytes. ``lower`` turns A-Z into a-z first."""
        data, text_bounds = flatten_bytes(texts)
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        inside = np.frombuffer(data.tobytes().translate(is_word_byte.tobytes()), bool)
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[text_bounds] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        lengths = np.flatnonzero(inside & ~continues[1:]) + 1 - starts
        return cls(
            data, text_bounds, starts, lengths, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """The bytes of each word."""
        edges = np.append(
            np.stack([self.starts, self.starts + self.lengths], axis=1), len(self.data)
        )
        return to_binary_array(self.data, edges).take(2 * np.arange(len(self.starts)))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes = np.ndarray(len(self.data), "<u8", padded, strides=1)
        loads = (self.lengths + 7) // 8
        inward = 8 * concat_ranges(np.zeros_like(loads), loads)
        left = (np.repeat(self.lengths, loads) - inward).astype(np.uint64)
        values = eight_bytes[np.repeat(self.starts, loads) + inward] << (
            64 - 8 * np.minimum(left, 8)
        )
        return np.add.reduceat(
            mix64(values + left * _STEP), lengths_to_offsets(loads)[:-1]
        )


@dataclass(frozen=True)
class Minimizers:
    """Runs of consecutive windows that have the same minimizer: their core with the smallest hash.

    A window's minimizer depends on its content alone, so equal windows have equal ``keys``. A run
    has ``windows`` windows, the first at ``starts``, and its core lies at ``cores``.
    """

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    cores: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, bounds: np.ndarray, window: int, core: int
    ) -> "Minimizers":
        """The runs of all windows that lie within one row. Both lengths count symbols."""
        total = len(symbols) - window + 1
        found, previous = [np.empty((3, 0), np.int64)], -1
        for base in range(0, total, _CACHED_WINDOWS):
            hashes = ngram_hashes(
                symbols[base : base + _CACHED_WINDOWS + window - 1], core
            )
            least = _leftmost_minima(hashes, window - core + 1)
            new = np.flatnonzero(np.diff(least, prepend=previous - base) != 0)
            found.append(
                np.stack(
                    [base + new, base + least[new], hashes[least[new]].view(np.int64)]
                )
            )
            previous = base + least[-1]
        changes, cores, keys = np.concatenate(found, axis=1)
        starts = np.sort(np.concatenate([changes, bounds[bounds < total]]))
        rows = np.searchsorted(bounds, starts, "right") - 1
        windows = (
            np.minimum(np.append(starts, total)[1:], bounds[rows + 1] - window + 1)
            - starts
        )
        real = windows > 0
        run = np.searchsorted(changes, starts[real], "right") - 1
        return cls(rows[real], starts[real], windows[real], cores[run], keys[run])


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of hashes, the place of the first whose upper half is smallest."""
    ranked = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        covered += step
    return (ranked & 0xFFFFFFFF).view(np.int64)

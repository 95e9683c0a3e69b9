"""SentencePiece encoding and decoding. Encoding runs a Viterbi search over a trie of words.

Each task pre-tokenizes a batch of texts into words with a leading space marker, splitting further
at any boundary that no piece can span. Sorting the distinct words gives a depth-first traversal of
their trie, and a stack holds the forward score of each prefix of the current word. Only the
characters after the prefix shared with the previous word are processed. No shuffle is needed.

The scores of a BPE model are merge ranks, so the highest-scoring path is not the tokenization that a
language model was trained on. A sequence of pieces is the BPE encoding if and only if each adjacent
pair, encoded in isolation, yields the same two pieces. The search allows only such transitions, so
its ids match those of the ``sentencepiece`` library.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import arrays
from rosterflow.llm.documents import text_or_empty, with_fields
from rosterflow.llm.vocabularies import PIECE_FILE, SPACE_MARKER, PieceVocabulary

_TRANSITION_CACHE_SIZE = 2**18
_WORD_BATCH_SIZE = 50_000


def encode_pieces(
    docs: DataFrame, model: str = PIECE_FILE, follow_merges: bool = True
) -> DataFrame:
    """Tokenize each row, adding ``ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    No BOS or EOS token is added. Disable ``follow_merges`` for a unigram model, whose encoding is
    the highest-scoring path. Out-of-vocabulary characters use byte fallback. Only texts containing
    a literal U+2581, which SentencePiece treats as a space, fail to round-trip.

    Null and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. Runtime is linear
    in text and word length. Rows are encoded independently, regardless of document id. Empty input
    returns no rows. Other columns are preserved unless their names collide with an output column.
    """
    vocabulary = PieceVocabulary.load(model)

    @F.arrow_udf("ids ARRAY<INT>, n_tokens LONG, round_trips BOOLEAN")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, vocabulary, follow_merges)

    # Mark the UDF nondeterministic so that a filter on its output does not make Spark evaluate it twice.
    return with_fields(
        docs, encode.asNondeterministic()(F.make_valid_utf8(text_or_empty()))
    )


def decode_pieces(df: DataFrame, model: str = PIECE_FILE) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, replacing any existing column of that name.

    A null array decodes to an empty string. Control tokens, null ids and out-of-range ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokens = pa.array(PieceVocabulary.load(model).tokens)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in arrays.split_by_size(batch.value_lengths().to_numpy()):
                yield _decode_to_bytes(batch[batch_slice], tokens)

    valid_ids = F.filter(
        F.coalesce("ids", F.array()),
        lambda token_id: token_id.between(0, len(tokens) - 1),
    )
    return df.withColumn("text", F.make_valid_utf8(decode(valid_ids).cast("string")))


class Lattice:
    """Per-task Viterbi search that caches transitions between pieces."""

    def __init__(self, vocabulary: PieceVocabulary, follow_merges: bool):
        self._pieces = vocabulary.pieces
        self._byte_ids = vocabulary.byte_ids
        self._follow_merges = follow_merges
        self._prefixes = {
            piece[:size] for piece in self._pieces for size in range(len(piece))
        }
        # SentencePiece scores an unknown character 10 below its lowest-scoring piece.
        self._unknown = (None, min(score for _, score in self._pieces.values()) - 10)
        self._step = lru_cache(_TRANSITION_CACHE_SIZE)(self._pieces_ending)
        self._may_follow = lru_cache(_TRANSITION_CACHE_SIZE)(self._stay_apart)
        self.visited_nodes = 0

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word in an array of distinct words."""
        order = pc.sort_indices(words).to_numpy()
        batches = (
            words.take(order[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(order), _WORD_BATCH_SIZE)
        )
        paths = self._best_paths(
            chain.from_iterable(batch.to_pylist() for batch in batches)
        )
        ids = np.fromiter(paths, np.int32)
        word_ends = np.flatnonzero(ids < 0)
        encodings = arrays.to_list_array(
            ids[ids >= 0], np.append(0, word_ends - np.arange(len(word_ends)))
        )
        return encodings.take(np.argsort(order))

    def _best_paths(self, words: Iterable[str]) -> Iterator[int]:
        """Traverse the trie of sorted words, yielding each word's token ids followed by a -1 sentinel."""
        step = self._step
        may_follow = self._may_follow
        follow_merges = self._follow_merges
        # One entry per prefix: (best score, last piece on that path, its id, suffix that can extend to a piece).
        stack, prev_word = [(0.0, "", None, "")], ""
        for word in words:
            prefix_length = _common_prefix_length(prev_word, word)
            del stack[prefix_length + 1 :]
            partial_match = stack[-1][3]
            for character in word[prefix_length:]:
                partial_match, candidates = step(partial_match + character)
                best = (-inf,)
                for piece, stack_offset, token_id, piece_score in candidates:
                    score, prev_piece, _, _ = stack[stack_offset]
                    if score + piece_score > best[0] and (
                        not follow_merges or may_follow(prev_piece, piece)
                    ):
                        best = (score + piece_score, piece, token_id, partial_match)
                        if follow_merges:
                            break
                stack.append(best)
            self.visited_nodes += len(word) - prefix_length
            prev_word, depth, path = word, len(word), [-1]
            while depth:
                _, piece, token_id, _ = stack[depth]
                if token_id is None:
                    path += [self._byte_ids[byte] for byte in reversed(piece.encode())]
                else:
                    path.append(token_id)
                depth -= len(piece)
            yield from reversed(path)

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple]]:
        """Return the longest suffix that is a proper prefix of a piece, and the candidate pieces ending ``text``."""
        suffixes = [text[start:] for start in range(len(text))]
        candidates = [
            (suffix, -len(suffix), *self._pieces.get(suffix, self._unknown))
            for suffix in suffixes
            if suffix in self._pieces or len(suffix) == 1
        ]
        return (
            next((suffix for suffix in suffixes if suffix in self._prefixes), ""),
            candidates,
        )

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE (highest score first, leftmost on ties) reproduces two pieces from their characters."""
        symbols = list(prev_piece + piece)
        while True:
            best_score, best_index = -inf, None
            for i in range(1, len(symbols)):
                merge = self._pieces.get(symbols[i - 1] + symbols[i])
                if merge and merge[1] > best_score:
                    best_score, best_index = merge[1], i
            if best_index is None:
                return symbols == ([prev_piece, piece] if prev_piece else [piece])
            symbols[best_index - 1] += symbols.pop(best_index)


def _encode_batches(
    batches: Iterable[pa.Array], vocabulary: PieceVocabulary, follow_merges: bool
) -> Iterator[pa.Array]:
    lattice = Lattice(vocabulary, follow_merges)
    tokens = pa.array(vocabulary.tokens)
    for batch in arrays.rebatch_arrays(batches, arrays.WORD_TABLE_BYTES):
        sub_batches = list(arrays.rebatch_arrays([batch]))
        words, offsets = zip(
            *(_pretokenize(texts, vocabulary) for texts in sub_batches)
        )
        words, indices = arrays.distinct(list(words))
        encodings = lattice.encode(words.cast(pa.string()))
        for texts, word_indices, word_offsets in zip(sub_batches, indices, offsets):
            flat_ids, id_offsets = arrays.flatten_lists(encodings.take(word_indices))
            ids = arrays.to_list_array(flat_ids, id_offsets[word_offsets])
            round_trips = pc.equal(
                _decode_to_bytes(ids, tokens), texts.cast(pa.binary())
            )
            columns = [ids, np.diff(id_offsets[word_offsets]), round_trips]
            yield pa.StructArray.from_arrays(
                columns, ["ids", "n_tokens", "round_trips"]
            )


def _common_prefix_length(first: str, second: str) -> int:
    length = 0
    for a, b in zip(first, second):
        if a != b:
            break
        length += 1
    return length


def _pretokenize(
    texts: pa.Array, vocabulary: PieceVocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Return independently encodable words, with a plain space as the marker, and each text's word offsets."""
    data, offsets = arrays.flatten_bytes(pc.replace_substring(texts, SPACE_MARKER, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(vocabulary.lead))
    offsets = offsets + arrays.lengths_to_offsets(is_nonempty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined_bytes[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )


def _decode_to_bytes(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """Decode lists of token ids to bytes, stripping each text's leading space marker."""
    flat_ids, offsets = arrays.flatten_lists(ids)
    data, token_offsets = arrays.flatten_bytes(tokens.take(flat_ids))
    texts = arrays.to_binary_array(data, token_offsets[offsets])
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )

"""Quality filters based on tokenizer fertility.

Public vocabularies are trained on ordinary prose. Low-quality text needs more tokens per character,
triggers byte fallback more often, or has low token entropy. Typical values depend on the language,
so each language, or failing that each script, has its own tolerance band for these metrics.

Metrics are computed map-side, and a task encodes each distinct word in a batch only once.
Only the metrics are materialized and shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import arrays
from rosterflow.llm.documents import (
    WHITESPACE,
    restore_columns,
    stash_columns,
    text_or_empty,
    with_fields,
)
from rosterflow.llm.vocabularies import BYTE_PAIR_FILE, PIECE_FILE, Vocabulary
from rosterflow.operators.skew import join_small
from rosterflow.scratch import materialize

# A mixed-script word is assigned to the last matching script in this list.
SCRIPTS = (
    "Other",
    "Latin",
    "Greek",
    "Cyrillic",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Han",
    "Hangul",
    "Katakana",
    "Hiragana",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MIN_WORDS = 20
_REPEAT_WINDOW = 8
_MAX_REPEAT_PERCENT = 30

_METRICS_SCHEMA = (
    "n_words LONG, word_chars LONG, n_symbols LONG, n_repeat_words LONG, script STRING, "
    "chars_per_token DOUBLE, fallback_share DOUBLE, token_entropy DOUBLE"
)
_FERTILITY_METRICS = ("chars_per_token", "fallback_share", "token_entropy")
_BAND_KEYS = ("script", "lang", "length_class")

# Fallback order: a row uses the first level that has a band. The last level is corpus-wide.
_BAND_LEVELS = (_BAND_KEYS, ("script", "length_class"), ("script",), ())

# Entropy is normalized by the maximum for this many tokens, or for the token count if that is lower.
_ENTROPY_TOKENS = 256
_WORDS_PER_CALL = 500


@dataclass(frozen=True)
class BandTolerances:
    """Tolerances that set the width of a band around the median.

    A band extends ``spreads`` interquartile ranges on each side. The per-metric fields set a minimum
    margin, so that harmless outliers in a very uniform corpus are not rejected. Every band except
    the corpus-wide one requires at least ``min_documents`` documents.
    """

    spreads: float = 3.0
    chars_per_token: float = 0.35
    fallback_share: float = 0.1
    token_entropy: float = 0.06
    min_documents: int = 20


def measure_fertility(
    docs: DataFrame, tokenizers: Sequence[str] = (PIECE_FILE, BYTE_PAIR_FILE)
) -> DataFrame:
    """Add quality metrics to each row, computed over its full text.

    ``n_words``, ``word_chars`` and ``n_symbols`` (any of ``#*$%&|<>``) are counts. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by
    repeated 8-grams. ``base_failed`` flags texts with fewer than 20 words or over 30% repeated words.
    ``script`` is the dominant script by character count, with ties going to the first in ``SCRIPTS``.
    ``chars_per_token``, ``fallback_share`` and ``token_entropy`` are averaged over the tokenizers,
    and are 0 for texts with no words.
    """
    vocabularies = [Vocabulary.load(file) for file in tokenizers]
    script_table = _build_script_table()

    @F.arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in arrays.rebatch_arrays(batches, arrays.WORD_TABLE_BYTES):
            yield from _measure_batch(batch, vocabularies, script_table)

    lines = F.filter(
        F.split(text_or_empty(), "\n"),
        lambda line: F.btrim(line, F.lit(WHITESPACE)) != "",
    )
    n_dup_lines = F.transform(
        F.array(lines), lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )[0]
    base_failed = F.expr(
        f"n_words < {_MIN_WORDS} OR 100 * n_repeat_words > {_MAX_REPEAT_PERCENT} * n_words"
    )
    metrics = with_fields(docs, compute_metrics(F.make_valid_utf8(text_or_empty())))
    return metrics.withColumns(
        {"n_dup_lines": n_dup_lines.cast("long"), "base_failed": base_failed}
    )


def fit_bands(
    metrics: DataFrame, tolerances: BandTolerances = BandTolerances()
) -> DataFrame:
    """Fit a ``band`` per ``script``, ``lang`` and ``length_class``, plus rollups where null is a wildcard.

    Bands are fitted on all documents that pass the base rules. Quartiles are computed from value
    counts of the metrics rounded to three decimals, so no language becomes a hot key.
    """
    grouping_sets = (
        F.struct(
            *(
                (F.col(key) if key in keys else F.lit(None)).alias(key)
                for key in _BAND_KEYS
            )
        )
        for keys in _BAND_LEVELS
    )
    value_counts = (
        metrics.where("NOT base_failed")
        .select("script", "lang", _length_class(), *_FERTILITY_METRICS)
        .unpivot(list(_BAND_KEYS), list(_FERTILITY_METRICS), "measure", "value")
        .groupBy(*_BAND_KEYS, "measure", F.round("value", 3).alias("value"))
        .count()
        .select(
            F.inline(F.array_distinct(F.array(*grouping_sets))),
            "measure",
            "value",
            "count",
        )
    )
    limits = []
    for name in _FERTILITY_METRICS:
        quartiles = F.percentile(
            F.when(F.col("measure") == name, F.col("value")),
            [0.25, 0.5, 0.75],
            F.col("count"),
        )
        margin = F.greatest(
            tolerances.spreads * (quartiles[2] - quartiles[0]),
            F.lit(getattr(tolerances, name)),
        )
        limits += [
            (quartiles[1] - margin).alias(f"min_{name}"),
            (quartiles[1] + margin).alias(f"max_{name}"),
        ]
    return (
        value_counts.groupBy(*_BAND_KEYS)
        .agg(
            F.struct(*limits).alias("band"),
            (F.sum("count") / len(_FERTILITY_METRICS)).alias("documents"),
        )
        .where((F.col("documents") >= tolerances.min_documents) | F.isnull("script"))
        .drop("documents")
    )


def evaluate_fertility(
    docs: DataFrame,
    tokenizers: Sequence[str] = (PIECE_FILE, BYTE_PAIR_FILE),
    bands: DataFrame | BandTolerances = BandTolerances(),
) -> DataFrame:
    """Add the ``measure_fertility`` columns, ``kept`` and ``reason`` to each row, and drop ``text``.

    ``bands`` is either the output of ``fit_bands``, for example on a trusted corpus, or the
    tolerances for fitting bands on ``docs``. Limits are inclusive. A row with no exact band falls back
    to the band for its script and length, then its script, then the corpus. If the bands were
    fitted on no documents, only the base rules apply.

    Null and empty texts fail the base rules, and long texts are never truncated. A row with a null
    ``lang`` uses its script's band. Duplicate rows and rows without an id are included. Empty input
    returns no rows. Other columns pass through unless their names collide with an output column.
    """
    metrics = materialize(measure_fertility(docs, tokenizers).drop("text"))
    if isinstance(bands, BandTolerances):
        bands = materialize(fit_bands(metrics, bands))
    df = metrics.select(
        *stash_columns(metrics),
        "script",
        "lang",
        _length_class(),
        "base_failed",
        *_FERTILITY_METRICS,
    )
    for level, keys in enumerate(_BAND_LEVELS):
        level_filter = " AND ".join(
            f"{key} IS {'NOT ' * (key in keys)}NULL" for key in _BAND_KEYS
        )
        level_bands = bands.where(level_filter).select(
            *keys, F.col("band").alias(f"band_{level}")
        )
        df = (
            join_small(df, level_bands, keys, "left")
            if keys
            else df.join(F.broadcast(level_bands), F.lit(True), "left")
        )
    reason = _rejection_reason(
        F.coalesce(*(f"band_{level}" for level in range(len(_BAND_LEVELS))))
    )
    return restore_columns(
        df.withColumns({"kept": F.isnull(reason), "reason": reason}), "kept", "reason"
    )


def _length_class() -> Column:
    """Bucket word counts by powers of two, up to 1,024, because metrics vary more in short texts."""
    return F.floor(F.log2(F.least(F.greatest("n_words", F.lit(1)), F.lit(1024)))).alias(
        "length_class"
    )


def _rejection_reason(band: Column) -> Column:
    return (
        F.when(F.col("base_failed"), "base")
        .when(F.col("fallback_share") > band["max_fallback_share"], "byte_fallback")
        .when(F.col("chars_per_token") < band["min_chars_per_token"], "short_tokens")
        .when(F.col("chars_per_token") > band["max_chars_per_token"], "long_tokens")
        .when(F.col("token_entropy") < band["min_token_entropy"], "low_entropy")
    )


def _build_script_table() -> np.ndarray:
    """Map each code point below the surrogates to its ``SCRIPTS`` index. The last entry covers all higher ones."""
    characters = pa.array(map(chr, range(0xD800)))
    table = np.zeros(len(characters) + 1, np.uint8)
    for script_idx, script in enumerate(SCRIPTS[1:], start=1):
        table[
            pc.indices_nonzero(pc.match_substring_regex(characters, rf"\p{{{script}}}"))
        ] = script_idx
    return table


def _measure_batch(
    batch: pa.Array, vocabularies: list[Vocabulary], script_table: np.ndarray
) -> Iterator[pa.Array]:
    raw_words, bounds = zip(
        *(
            (words.spelled(), words.bounds)
            for words in map(arrays.Words.of, arrays.rebatch_arrays([batch]))
        )
    )
    raw_words, word_ids_by_chunk = arrays.distinct(list(raw_words))
    data, byte_bounds = arrays.flatten_bytes(raw_words)
    words = raw_words.cast(pa.string())
    char_counts = pc.utf8_length(words).to_numpy()
    symbol_counts = arrays.row_sums(_IS_SYMBOL[data], byte_bounds)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
    scripts = np.maximum.reduceat(
        script_table.take(code_points, mode="clip"),
        arrays.lengths_to_offsets(char_counts)[:-1],
    )
    encodings = [
        _encode_words(words, char_counts, vocabulary) for vocabulary in vocabularies
    ]

    for word_ids, word_bounds in zip(word_ids_by_chunk, bounds):
        n_words = np.diff(word_bounds)
        script_chars = np.zeros((len(n_words), len(SCRIPTS)), np.int64)
        np.add.at(
            script_chars.ravel(),
            arrays.parent_indices(n_words) * len(SCRIPTS) + scripts[word_ids],
            char_counts[word_ids].astype(np.int64),
        )
        word_chars = script_chars.sum(axis=1)
        fertility = [
            _compute_fertility(
                encoding.take(word_ids), word_bounds, word_chars, vocabulary
            )
            for encoding, vocabulary in zip(encodings, vocabularies)
        ]
        columns = {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": arrays.row_sums(symbol_counts[word_ids], word_bounds),
            "n_repeat_words": _count_repeated_words(word_ids, word_bounds),
            "script": pa.array(SCRIPTS).take(script_chars.argmax(axis=1)),
        }
        yield pa.record_batch(
            columns | dict(zip(_FERTILITY_METRICS, np.mean(fertility, axis=0)))
        ).to_struct_array()


def _encode_words(
    words: pa.Array, char_counts: np.ndarray, vocabulary: Vocabulary
) -> pa.ListArray:
    """Return the token ids of each space-prefixed word. Words are encoded in batches and split by offset."""
    chunks = (
        words[start : start + _WORDS_PER_CALL].to_pylist()
        for start in range(0, len(words), _WORDS_PER_CALL)
    )
    texts = (f" {' '.join(chunk)}".removeprefix(vocabulary.lead) for chunk in chunks)
    token_ids = np.concatenate(
        [[], *map(vocabulary.encode, texts)], dtype=np.int32, casting="unsafe"
    )
    offsets = arrays.lengths_to_offsets(vocabulary.characters[token_ids])
    return arrays.to_list_array(
        token_ids,
        np.searchsorted(offsets, arrays.lengths_to_offsets(char_counts + 1), "right")
        - 1,
    )


def _compute_fertility(
    encodings: pa.ListArray,
    word_bounds: np.ndarray,
    word_chars: np.ndarray,
    vocabulary: Vocabulary,
) -> list[np.ndarray]:
    """Compute each text's characters per token, byte fallback rate and token entropy for one vocabulary."""
    token_ids, bounds = arrays.flatten_lists(encodings)
    token_ids = token_ids.copy()
    bounds = bounds[word_bounds]
    arrays.sort_rows(token_ids, bounds)
    row_indices = arrays.parent_indices(np.diff(bounds))
    n_tokens = np.maximum(np.diff(bounds), 1)
    run_bounds = arrays.run_offsets(row_indices, token_ids)
    row_indices = row_indices[run_bounds[:-1]]
    distinct_ids = token_ids[run_bounds[:-1]]
    token_probs = np.diff(run_bounds) / n_tokens[row_indices]
    entropy = np.bincount(
        row_indices, -token_probs * np.log2(token_probs), len(n_tokens)
    )
    fallback_share = np.bincount(
        row_indices, token_probs * vocabulary.is_fallback[distinct_ids], len(n_tokens)
    )
    return [
        word_chars / n_tokens,
        fallback_share,
        entropy / np.log2(np.clip(n_tokens, 2, _ENTROPY_TOKENS)),
    ]


def _count_repeated_words(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngram_counts = np.maximum(np.diff(bounds) - _REPEAT_WINDOW + 1, 0)
    starts = arrays.concat_ranges(bounds[:-1], ngram_counts)
    hashes = arrays.ngram_hashes(
        arrays.mix64(word_ids.astype(np.uint64)), _REPEAT_WINDOW
    )[starts]
    hashes += arrays.parent_indices(ngram_counts).astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeat_starts = starts[pc.indices_nonzero(pc.is_in(hashes, duplicate_hashes))]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[repeat_starts + offset] = True
    return arrays.row_sums(is_covered, bounds)

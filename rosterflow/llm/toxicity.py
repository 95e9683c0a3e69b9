"""Toxicity scoring with a factorization machine over hashed terms.

A term is a lower-cased word or its stem, hashed into a fixed number of buckets. Besides a weight for
each term, the model learns pairwise interactions, such as an insult with the mention of a group.
It is fitted on all terms of the labelled sample, relying on regularization to suppress irrelevant ones.
Scoring is a single pass over the texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm import arrays
from rosterflow.llm.documents import text_or_empty
from rosterflow.llm.factorization import (
    TrainingDataset,
    FactorizationMachine,
    Features,
    TrainingSettings,
)
from rosterflow.scratch import materialize, scratch_scope

# ASCII letters and digits, plus every byte of a non-ASCII character.
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"

# A stem is a fixed-length byte prefix. It lets the model generalize to unseen word forms.
_STEM_LENGTHS = (4, 6)

# Large enough that harmless words rarely collide with toxic ones. Empty buckets add no model parameters.
_NUM_BUCKETS = 2**22

# Critical value of the G statistic at p = 0.01.
_G_TEST_THRESHOLD = 6.63


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the hash buckets of its known terms, in feature order."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, hashes = _hash_terms(texts)
        feature_index = np.full(_NUM_BUCKETS, -1, np.int32)
        feature_index[self.terms] = np.arange(len(self.terms))
        buckets, offsets = arrays.sorted_unique_rows(
            hashes % _NUM_BUCKETS, np.searchsorted(rows, np.arange(len(texts) + 1))
        )
        is_known = feature_index[buckets] >= 0
        active, columns = np.unique(
            feature_index[buckets[is_known]], return_inverse=True
        )
        machine = replace(
            self.machine,
            weights=self.machine.weights[active],
            factors=self.machine.factors[:, active],
        )
        return machine.probabilities(
            Features(
                arrays.parent_indices(np.diff(offsets))[is_known], columns, len(texts)
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_copies: int = 50,
    training: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic``, using the full text of at most ``max_rows`` documents.

    Documents are sampled by a hash of their id, and all their terms are used. Each group of duplicates
    is downsampled to about ``max_copies`` documents; otherwise every word of a heavily duplicated text
    would appear to predict its label. Terms are streamed to a temporary file, so training needs
    memory only for the model and one mini-batch, not for the whole sample.

    Null labels and labels without a document are ignored. Duplicate ids count once, using the
    lexicographically greatest text, and are toxic if any of their labels is. If only one class is
    present the model gives every text the same score; with no labels at all, that score is 0.5.
    """

    @F.arrow_udf("array<long>")
    def distinct_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.rebatch_arrays(batches):
            rows, hashes = _hash_terms(texts)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            yield arrays.to_list_array(*arrays.sorted_unique_rows(hashes, offsets))

    with scratch_scope(), TemporaryFile() as spill_file:
        sample = materialize(
            labels.where(F.isnotnull("toxic"))
            .groupBy("doc_id")
            .agg(F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("toxic"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_rows)
        )
        texts = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max(F.make_valid_utf8(text_or_empty())).alias("text"))
        )
        with_terms = materialize(
            texts.select("doc_id", "toxic", distinct_terms("text").alias("terms"))
        )
        buckets = F.array_distinct(
            F.transform(
                "terms", lambda term: F.pmod(term, F.lit(_NUM_BUCKETS)).cast("int")
            )
        )
        training_df = _downsample_duplicates(with_terms, max_copies).select(
            "doc_id", "toxic", buckets
        )
        dataset = TrainingDataset(
            training_df.toLocalIterator(), _NUM_BUCKETS, spill_file
        )
        return ToxicityModel(
            dataset.terms,
            FactorizationMachine.fit(
                dataset, training, _compute_penalty_weights(dataset)
            ),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 at or above the threshold, else 0.

    The score depends only on the full, untruncated text, so identical texts get identical scores.
    Null and empty texts get the score of a text without known terms. Empty input returns no
    rows. Other columns pass through, but existing ``score`` and ``predicted`` columns are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.rebatch_arrays(batches):
            yield pa.array(broadcast_model.value.score(texts))

    # Mark the UDF nondeterministic, or Spark would evaluate it twice when the result is filtered on.
    scored = docs.withColumn(
        "score", score.asNondeterministic()(F.make_valid_utf8(text_or_empty()))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term, ordered by row."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
    )
    words = arrays.Words.of(normalized, _IS_TERM_BYTE)
    stems = [
        replace(words, lengths=np.minimum(words.lengths, size)).hashes() + size
        for size in _STEM_LENGTHS
    ]
    is_term = np.stack([words.lengths >= size for size in (0, *_STEM_LENGTHS)], axis=1)
    hashes = np.stack([words.hashes(), *stems], axis=1)[is_term]
    return np.repeat(
        arrays.parent_indices(words.counts), is_term.sum(axis=1)
    ), hashes.view(np.int64)


def _downsample_duplicates(sample: DataFrame, max_copies: int) -> DataFrame:
    """Downsample each group of exact or near duplicates to about ``max_copies`` documents.

    Duplicates are identified by their label and their four smallest, or four largest, term hashes.
    """
    sketches = (F.slice(terms, 1, 4) for terms in (F.col("terms"), F.reverse("terms")))
    signatures = sample.select(
        "doc_id",
        F.explode(F.array(*(F.xxhash64("toxic", s) for s in sketches))).alias("mark"),
    )
    large_groups = signatures.groupBy("mark").count().where(F.col("count") > max_copies)
    uniform_hash = F.hash("doc_id") / 2**32 + 0.5
    excess = signatures.join(F.broadcast(large_groups), "mark").where(
        uniform_hash * F.col("count") >= max_copies
    )
    return sample.join(F.broadcast(excess.select("doc_id")), "doc_id", "left_anti")


def _compute_penalty_weights(dataset: TrainingDataset) -> np.ndarray:
    """Return each term's regularization weight: 1 if a G-test links it to the label, otherwise higher.

    The weight grows with the mean length of the texts containing the term, so the model cannot memorize
    a long text through its many words. Signal shared by several texts, such as a term pair, still outweighs it.
    """

    def g_test_cell(
        observed: np.ndarray, term_total: np.ndarray, label_total: int
    ) -> np.ndarray:
        return observed * np.log(
            np.maximum(observed * num_rows, 1) / np.maximum(term_total * label_total, 1)
        )

    num_rows = len(dataset.labels)
    num_toxic = dataset.labels.sum()
    num_clean = num_rows - num_toxic
    doc_freq, toxic_doc_freq, doc_length_sum = np.zeros((3, len(dataset.terms)))
    for labels, active, features in dataset:
        doc_freq[active] += np.bincount(features.columns)
        toxic_doc_freq[active] += features.spread(labels, len(active))
        doc_length_sum[active] += features.spread(
            np.bincount(features.rows), len(active)
        )
    g_statistic = 2 * (
        g_test_cell(toxic_doc_freq, doc_freq, num_toxic)
        + g_test_cell(doc_freq - toxic_doc_freq, doc_freq, num_clean)
        + g_test_cell(num_toxic - toxic_doc_freq, num_rows - doc_freq, num_toxic)
        + g_test_cell(
            num_clean - doc_freq + toxic_doc_freq, num_rows - doc_freq, num_clean
        )
    )
    return np.where(
        g_statistic >= _G_TEST_THRESHOLD, 1.0, np.sqrt(doc_length_sum / doc_freq)
    )

"""Near-duplicate detection: an exact Jaccard join on word shingles, using ``metric_join``.

Unrelated texts are all at distance 1 from each other, so pivots sampled from the whole corpus would
put every document into every window. The initial pivots therefore come from an exact prefix filter
(Chaudhuri, Ganti and Kaushik, ICDE 2006): two linked documents share one of their rarest shingles,
the first document with that shingle is its pivot, and a document is assigned to the regions of all its
pivots. Identical shingle sets are deduplicated before the join. Shingles are compared as 64-bit hashes.
"""

import hashlib
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm import arrays
from rosterflow.llm.documents import (
    select_unique_documents,
    restore_columns,
    stash_columns,
)
from rosterflow.llm.metric_join import JoinSettings, join_regions
from rosterflow.operators.components import connected_components
from rosterflow.operators.skew import (
    join_salted,
    join_small,
    narrowed_to,
    disable_broadcast,
)
from rosterflow.scratch import materialize, self_cleaning


@self_cleaning
def find_near_copies(
    docs: DataFrame, shingle_words: int = 5, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each document.

    A document is represented by its distinct shingles of ``shingle_words`` words, with A-Z lowercased;
    a shorter text is a single shingle. Documents are linked if their Jaccard similarity is at least the
    threshold. ``n_links``, included if ``count_links`` is set, counts the other documents linked to
    this one. ``component_id`` is the smallest id in its connected component.

    Null texts and texts with no words match nothing, and long texts are never truncated. Rows with
    the same id and text count as one document. Null ids and ids with conflicting texts are excluded
    from the output. Empty input returns no rows. Other columns are ignored.
    """
    texts = select_unique_documents(docs)
    sketches = materialize(_build_sketches(texts, shingle_words, settings.threshold))
    sets = materialize(
        sketches.where("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )

    def shingle_batches(batches):
        for batch in arrays.rebatch_by_text_size(batches):
            elements = arrays.to_list_array(
                *_build_shingle_sets(batch["text"], shingle_words)
            )
            yield batch.drop_columns("text").append_column("elements", elements)

    candidates = _assign_initial_regions(sketches, sets, settings.threshold).join(
        sets.drop("digest"), "doc_id"
    )
    members = materialize(
        disable_broadcast(candidates)
        .join(texts, "doc_id")
        .mapInArrow(
            shingle_batches,
            "doc_id LONG, regions ARRAY<LONG>, size LONG, copies LONG, elements ARRAY<LONG>",
        )
    )
    edges = join_regions(members, settings)
    labels = connected_components(edges.selectExpr("doc_id AS a", "peer AS b"))
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    clusters = (
        sets.join(
            join_salted(labels, component_ids, ["component"], "inner"),
            F.expr("doc_id = node"),
            "left",
        )
        .join(
            edges.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .selectExpr(
            "digest",
            "coalesce(component_id, doc_id) AS first",
            "copies - 1 + coalesce(links, 0) AS links",
        )
    )
    result = join_salted(
        sketches.drop("sample"), clusters, ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first, doc_id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )
    return result if settings.count_links else result.drop("n_links")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component. Remaining rows are unchanged."""
    clusters = find_near_copies(
        docs, shingle_words, replace(settings, count_links=False)
    )
    duplicates = clusters.where("doc_id != component_id").select("doc_id")
    return restore_columns(
        join_small(
            docs.select(*stash_columns(docs), "doc_id"),
            duplicates,
            ["doc_id"],
            "left_anti",
        )
    )


def _build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array and row offsets."""
    words = arrays.Words.of(texts, lower=True)
    # Zero-pad each text so that a short one still produces a full shingle.
    starts = arrays.lengths_to_offsets(words.counts + length)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    shingles = arrays.ngram_hashes(padded, length)[
        arrays.concat_ranges(starts[:-1], counts)
    ].view(np.int64)
    return arrays.sorted_unique_rows(shingles, arrays.lengths_to_offsets(counts))


def _prefix_slack(threshold: Fraction) -> Fraction:
    """Return the fraction of shingles sampled beyond the standard prefix, so frequent ones can be pruned."""
    return threshold / 4


def _build_sketches(texts: DataFrame, length: int, threshold: Fraction) -> DataFrame:
    """Summarize each document's shingle set as its ``size``, ``digest`` and a ``sample`` of its smallest hashes.

    The samples of two linked sets overlap by more shingles than either set's prefix slack.
    """
    sample_rate = 1 - threshold + _prefix_slack(threshold)

    def sketch_batches(batches):
        for batch in arrays.rebatch_by_text_size(batches):
            shingles, bounds = _build_shingle_sets(batch["text"], length)
            sizes = np.diff(bounds)
            sample_sizes = np.minimum(
                sizes, sizes * sample_rate.numerator // sample_rate.denominator + 1
            )
            digests = [
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in np.split(shingles, bounds[1:-1])
            ]
            sample = arrays.to_list_array(
                shingles[arrays.concat_ranges(bounds[:-1], sample_sizes)],
                arrays.lengths_to_offsets(sample_sizes),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "digest": digests,
                    "sample": sample,
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id LONG, size LONG, digest BINARY, sample ARRAY<LONG>"
    )


@self_cleaning
def _assign_initial_regions(
    sketches: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pivots, as ``regions``, of each distinct set that passes the prefix filter.

    Each set prunes its most frequent sampled shingles, up to its prefix slack. The rarest shingle
    shared by two linked samples is therefore retained in both.
    """
    sampled = sketches.select("doc_id", F.explode("sample").alias("shingle"))
    doc_freqs = materialize(sampled.groupBy("shingle").count().where("count > 1"))
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    slack = _prefix_slack(threshold)
    prefixes = materialize(
        join_salted(
            narrowed_to(sampled, doc_freqs, "shingle"),
            doc_freqs,
            ["shingle"],
            "inner",
            sample_from=sampled,
        )
        .join(sets.select("doc_id", "size"), "doc_id")
        .withColumn("rank", F.row_number().over(frequency_window).cast("long"))
        .where(F.col("rank") * slack.denominator > F.col("size") * slack.numerator)
        .select("doc_id", "shingle")
    )
    pivots = prefixes.groupBy("shingle").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("count")
    )
    return (
        join_salted(prefixes, pivots.where("count > 1"), ["shingle"], "inner")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("pivot")).alias("regions"))
    )

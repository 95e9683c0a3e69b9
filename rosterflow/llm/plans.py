"""Plans that run the operators with production settings on a folder containing ``documents`` and ``labels``.

Each plan returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from rosterflow.llm.documents import text_or_empty
from rosterflow.llm.exact_copies import find_exact_copies, normalised_text
from rosterflow.llm.fertility import evaluate_fertility
from rosterflow.llm.near_copies import find_near_copies
from rosterflow.llm.passages import remove_passages
from rosterflow.llm.pieces import encode_pieces
from rosterflow.llm.site_lines import remove_site_boilerplate
from rosterflow.llm.spans import covered_bytes
from rosterflow.llm.suffix_repeats import remove_repeats
from rosterflow.llm.token_counts import count_tokens
from rosterflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Source weights start equal and diverge during training, for an overall ratio of 1:2:3.
SCHEDULES = ((2, 1, 0), (2, 2, 2), (2, 3, 4))

CONTEXT_TOKENS = 512


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of document ids whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the holdout set."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return fit_toxicity(read_documents(spark, folder), labels.where(~is_held_out()))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the result of removing every occurrence of each repeated 200-byte substring.

    ``n_later_bytes`` is the number of bytes that would be removed if first occurrences were kept.
    """
    deduplicated = remove_repeats(
        _with_size(read_documents(spark, folder)), keep_first=False
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        covered_bytes(F.col("repeated_spans")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        covered_bytes(F.col("later_spans")).alias("n_later_bytes"),
    )


def fertility_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word statistics and tokenizer fertility, and check them against the language's accepted range."""
    return evaluate_fertility(
        read_documents(spark, folder).select("doc_id", "text", "lang")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "script",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return near-duplicate clusters and link counts, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_copies(read_documents(spark, folder))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    return remove_site_boilerplate(read_documents(spark, folder)).select(
        "doc_id", "source", "n_removed_lines", "text"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_passages(_with_size(read_documents(spark, folder))).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("text")).alias("n_removed"),
        F.size("passages").cast("long").alias("n_passages"),
        F.array_sort(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        "text",
    )


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled amount and positions in the training mix, ordered by first position."""
    docs = read_documents(spark, folder)
    curriculum = plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    return curriculum.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.get("positions", 0).alias("first_position"),
        "positions",
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, returning each document's canonical id and the SHA-256 of its normalised text."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", F.sha2(normalised_text(), 256).alias("text_sha256")
    )
    return find_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SentencePiece token ids and whether they decode to the original text."""
    return encode_pieces(read_documents(spark, folder)).select(
        "doc_id", "n_tokens", "round_trips", "ids"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored = score_toxicity(
        read_documents(spark, folder), train_toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count byte-level BPE tokens and flag documents that exceed the context length."""
    counts = count_tokens(read_documents(spark, folder))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


PLANS = (
    exact_copy_groups,
    near_copy_classes,
    texts_without_boilerplate,
    repeated_bytes,
    repeated_passages,
    fertility_verdicts,
    toxicity_scores,
    curriculum_mix,
    piece_ids,
    token_counts,
)


def _with_size(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", "text", F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    )

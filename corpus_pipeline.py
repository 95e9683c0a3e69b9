"""Corpus preprocessing pipeline: filter, clean, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents``
and ``labels``. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.curriculum import (
    expand_to_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
)
from rosterflow.llm.near_copies import remove_near_duplicates
from rosterflow.llm.pieces import encode_pieces
from rosterflow.llm.plans import SCHEDULES, read_documents, train_toxicity_model
from rosterflow.llm.site_lines import remove_site_boilerplate
from rosterflow.llm.toxicity import score_toxicity
from rosterflow.scratch import create_scratch_dir, scratch_scope
from rosterflow.sources.folders import find_committed_write, write_once

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or higher, using a model trained on the labels in ``sf_dir``.

    Scores depend only on the text. Null or empty text is scored as having no in-vocabulary terms.
    """
    return (
        score_toxicity(docs, train_toxicity_model(spark, sf_dir))
        .where("predicted = 0")
        .select(COLUMNS)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and recompute ``n_chars``.

    All rows are retained, even if their text becomes empty. Null text stays null.
    """
    cleaned = remove_site_boilerplate(docs.select(COLUMNS))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Rows with no words, a null id or an id shared by different texts pass through unchanged.
    """
    return remove_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the curriculum, in training order.

    A document appears up to three times with the same id. It is omitted if it has no words or
    falls outside its source's quota. Null is treated as a separate source.
    """
    docs = docs.select(COLUMNS)
    return expand_to_training_order(
        plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    ).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with SentencePiece token ids, with a round-trip check. Null text yields no tokens."""
    return encode_pieces(docs).select(
        "doc_id", "lang", "source", "n_tokens", "round_trips", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output as Parquet.

    Outputs go to ``out_dir``, or to a scratch directory by default. Rerunning with the same
    ``out_dir`` resumes after the last completed stage.
    """
    docs = read_documents(spark, sf_dir)
    out_dir = out_dir or create_scratch_dir(spark)
    for name, stage in STAGES:
        if not find_committed_write(spark, out_dir, name):
            with scratch_scope():
                write_once(stage(spark, docs, sf_dir), out_dir, name)
        docs = spark.read.parquet(*find_committed_write(spark, out_dir, name))
    return docs

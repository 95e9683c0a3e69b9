"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are duplicates if they are identical after collapsing each whitespace run to one space. The first
pass stores each row's length and prefix hash. The second normalises and hashes only the texts that share
both with another row. No text is shuffled, and only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.documents import (
    WHITESPACE,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from rosterflow.operators.skew import join_salted, join_small, narrowed_to
from rosterflow.scratch import materialize, self_cleaning


def normalised_text() -> Column:
    """Collapse each whitespace run in ``text`` to one space, treating null as the empty string."""
    # Skip single spaces, since these no-op replacements would dominate the cost.
    return F.regexp_replace(text_or_empty(), f"[{WHITESPACE}]{{2,}}|[\t-\r]", " ")


@self_cleaning
def find_exact_copies(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Flag exact duplicates, returning every row without ``text`` and with ``keep_id``, ``group_size`` and ``kept``.

    Exactly one row per duplicate group is kept: the one with the smallest ``doc_id`` (nulls last),
    with ties broken arbitrarily. Null and empty texts are equal. Texts are always compared in full;
    ``prefix_chars`` only affects how many need a full hash. Empty input returns no rows.
    Other columns pass through unless their names collide with a result column.
    """
    stashed_cols = stash_columns(docs.drop("text"))
    text = normalised_text()
    length = F.octet_length(text)
    prefix_hash = F.xxhash64(F.substring(text, 1, prefix_chars))
    signatures = materialize(
        docs.select(
            *stashed_cols, "doc_id", length.alias("length"), prefix_hash.alias("prefix")
        )
    )
    same_length = _filter_duplicate_keys(
        signatures.select("doc_id", "length", "prefix"), ["length"]
    )
    same_prefix = _filter_duplicate_keys(same_length, ["length", "prefix"])
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", F.monotonically_increasing_id())
    hashed = materialize(
        narrowed_to(docs, same_prefix, "doc_id").select(
            *stashed_cols,
            "doc_id",
            sort_key.alias("place"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    groups = hashed.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("group_size")
    )
    compared = join_salted(hashed, groups, ["digest"], "inner").selectExpr(
        "*", "first.doc_id AS keep_id", "place = first AS kept"
    )
    singletons = signatures.join(
        hashed.selectExpr("doc_id AS hashed_id"),
        F.expr("doc_id <=> hashed_id"),
        "left_anti",
    ).selectExpr("*", "doc_id AS keep_id", "1L AS group_size", "true AS kept")
    result_cols = ("keep_id", "group_size", "kept")
    return restore_columns(compared, *result_cols).union(
        restore_columns(singletons, *result_cols)
    )


def remove_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_copies`` keeps, unchanged."""
    key = F.struct("doc_id", F.xxhash64(text_or_empty()).alias("digest")).alias("key")
    retained_keys = (
        find_exact_copies(docs.select("doc_id", "text", key))
        .where("kept")
        .select("key")
    )
    retained_rows = docs.select(key, F.struct("*").alias("row")).join(
        retained_keys, "key", "left_semi"
    )
    return retained_rows.dropDuplicates(["key"]).select("row.*")


def _filter_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows whose keys occur more than once."""
    duplicate_keys = materialize(
        df.groupBy(*keys).count().where("count > 1").drop("count")
    )
    return join_small(df, duplicate_keys, keys, "left_semi")

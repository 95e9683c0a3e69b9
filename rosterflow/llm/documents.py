"""Shared helpers for reading document DataFrames and attaching operator results to them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.skew import disable_broadcast
from rosterflow.schemas import quoted

# Word delimiters: space, and tab through carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"

_STASH_PREFIX = "_aside_"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ``WHITESPACE``."""
    return F.regexp_count(text, F.lit(f"[^{WHITESPACE}]+")).cast("long")


def select_unique_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with ``text`` as UTF-8 bytes.

    Rows with the same id and text are deduplicated. Null ids and ids with conflicting
    texts are dropped.
    """
    df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    df = df.where(F.isnotnull("doc_id"))
    # Ids are usually unique, so check them first to avoid shuffling the text.
    if df.groupBy("doc_id").count().where("count > 1").count() == 0:
        return df
    text_bounds = df.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("text").alias("other")
    )
    return text_bounds.where("text = other").drop("other")


def with_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = _unused_column_prefix(docs)
    packed = docs.withColumn(temp_col, fields)
    field_names = packed.schema[temp_col].dataType.names
    return packed.withColumns(
        {field: F.col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def with_document_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` on ``doc_id`` and add ``build_fields(result)`` to each row using ``with_fields``.

    ``result`` is the matching row of ``results`` as a struct, or null if there is no match.
    """
    temp_col = _unused_column_prefix(docs)
    packed = disable_broadcast(results.select(F.struct("*").alias(temp_col)))
    joined = docs.join(packed, F.col("doc_id") == F.col(temp_col)["doc_id"], "left")
    return with_fields(joined, build_fields(F.col(temp_col))).drop(temp_col)


def stash_columns(docs: DataFrame) -> list[Column]:
    """Prefix every column to avoid collisions with operator columns. Spark still prunes the unused ones."""
    return [F.col(quoted(name)).alias(_STASH_PREFIX + name) for name in docs.columns]


def restore_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the stashed columns and append ``result_cols``, which replace any with the same names."""
    names = [
        name.removeprefix(_STASH_PREFIX)
        for name in df.columns
        if name.startswith(_STASH_PREFIX)
    ]
    restored = [
        F.col(quoted(_STASH_PREFIX + name)).alias(name)
        for name in names
        if name.lower() not in result_cols
    ]
    return df.select(*restored, *result_cols)


def _unused_column_prefix(docs: DataFrame) -> str:
    """Return a prefix that no existing column name starts with."""
    prefix = "_result"
    while any(column.lower().startswith(prefix) for column in docs.columns):
        prefix = f"_{prefix}"
    return prefix

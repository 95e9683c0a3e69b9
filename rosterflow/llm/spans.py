"""Helpers for byte spans within documents: ``start`` is inclusive and ``end`` is exclusive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.documents import text_or_empty


def merge_spans(
    spans: DataFrame, keys: tuple[str, ...] = ("doc_id",), **aggregations: Column
) -> DataFrame:
    """Merge adjacent or overlapping spans per key, computing ``aggregations`` over each merged group."""
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*keys, "start")
        .agg(
            F.max("end").alias("end"),
            *(expr.alias(name) for name, expr in aggregations.items())
        )
    )


def covered_bytes(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def text_without_spans(spans: Column) -> Column:
    """Return the bytes of ``text`` outside the spans, which must be sorted by start and may overlap."""

    def remove_spans(text: Column) -> Column:
        # Even with overlapping spans, every gap lies between the n-th sorted end and the (n + 1)-th start.
        gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
        gap_ends = F.array_append(spans["start"], F.octet_length(text).cast("long"))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda lo, hi: F.substring(text, lo + 1, F.greatest(hi - lo, F.lit(0))),
        )
        return F.array_join(gaps.cast("array<string>"), "").cast("binary")

    # Bind the text to a lambda argument so that its bytes are copied once instead of once per span.
    return F.transform(F.array(text_or_empty().cast("binary")), remove_spans)[0]

"""Offset ranges, gaps and statistics for topic partitions, computed without decoding messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.times import to_micros, micros_between
from rosterflow.operators.messages import deduplicate_messages
from rosterflow.operators.sequences import Sequences, max_before
from rosterflow.schemas import PRODUCER_PARTITION, REPAIR_PARTITION

PARTITION_KEYS = ("topic", "msg_partition")

# A cell covers 64 consecutive offsets, so its bitmask fits in one BIGINT.
CELL_BITS = 6


def cell_index(offset: Column | str) -> Column:
    """Return the index of the cell that contains an offset."""
    return F.shiftright(offset, CELL_BITS)


def offset_bit() -> Column:
    """Return the bit for msg_offset within its cell. OR-ing these bits deduplicates deliveries."""
    return F.expr("shiftleft(1L, int(msg_offset & 63))")


def present_ranges(deliveries: DataFrame) -> DataFrame:
    """Return disjoint ranges [range_start, range_end) that cover exactly the offsets present.

    Deliveries are aggregated into one bitmask per cell before the shuffle, making it up to
    64 times smaller than a distinct. Ranges are split at cell boundaries, so they may be adjacent.
    """
    cells = deliveries.groupBy(
        *PARTITION_KEYS, cell_index("msg_offset").alias("cell")
    ).agg(F.bit_or(offset_bit()).alias("mask"))
    # A range starts at a set bit that follows a clear bit, and spans the consecutive set bits.
    return (
        cells.withColumn("bit", F.expr("explode(sequence(0, if(mask = -1, 0, 63)))"))
        .where("getbit(mask & ~shiftleft(mask, 1), bit) = 1")
        .withColumn("range_start", F.shiftleft("cell", CELL_BITS) + F.col("bit"))
        .withColumn("rest", F.expr("bin(shiftrightunsigned(mask, bit))"))
        .withColumn(
            "size", F.expr("length(rest) - length(trim(TRAILING '1' FROM rest))")
        )
        .selectExpr(*PARTITION_KEYS, "range_start", "range_start + size AS range_end")
    )


def offset_gaps(
    deliveries: DataFrame,
    sparse: Sequence[int] = (PRODUCER_PARTITION, REPAIR_PARTITION),
) -> DataFrame:
    """Return each maximal range of missing offsets between two present offsets.

    The ``sparse`` partitions are excluded: their writers skip offsets by design, so gaps are not data loss.
    """
    dense_deliveries = deliveries.where(~F.col("msg_partition").isin(*sparse))
    return (
        Sequences.by_offset(
            present_ranges(dense_deliveries), PARTITION_KEYS, ["range_start"]
        )
        .annotate(gap_start=max_before("range_end"))
        .rows.where("gap_start < range_start")
        .selectExpr(
            *PARTITION_KEYS,
            "gap_start",
            "range_start - 1 AS gap_end",
            "range_start - gap_start AS missing",
        )
    )


def partition_stats(deliveries: DataFrame) -> DataFrame:
    """Return each partition's volume, offset range, time range and share of its topic's messages."""
    messages = deliveries.groupBy(
        *PARTITION_KEYS,
        "msg_offset",
        "msg_time",
        F.octet_length("msg_value").alias("size"),
        F.isnotnull("msg_key").alias("has_key"),
    ).count()
    stats = messages.groupBy(*PARTITION_KEYS).agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("msg_time").alias("first_time"),
        F.max("msg_time").alias("last_time"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("value_bytes"),
        F.count_if(F.isnull("size")).alias("null_values"),
        F.count_if("has_key").alias("keyed"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return stats.withColumn("topic_share", F.col("messages") / topic_total)


def late_messages(
    deliveries: DataFrame, allowed_lateness: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return messages more than ``allowed_lateness`` older than a message at a lower offset."""
    return (
        Sequences.by_offset(
            deduplicate_messages(deliveries, "msg_time"), PARTITION_KEYS, ["msg_offset"]
        )
        .annotate(newest_before=max_before("msg_time"))
        .rows.withColumn("late_us", micros_between("msg_time", "newest_before"))
        .where(F.col("late_us") > to_micros(allowed_lateness))
    )

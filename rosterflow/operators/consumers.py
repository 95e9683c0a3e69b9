"""Consumer lag, read coverage and ingest latency, computed from the consumers' progress log.

A read covers the offsets [from_offset, until_offset). Reads overlap and may span a whole
partition, so these operators avoid joining each message to every read that covers it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.times import micros_between, utc_date
from rosterflow.operators.messages import deduplicate_messages
from rosterflow.operators.offsets import (
    CELL_BITS,
    PARTITION_KEYS,
    cell_index,
    offset_bit,
    present_ranges,
)
from rosterflow.operators.quantiles import exact_percentiles
from rosterflow.operators.sequences import Sequences, max_before, lag_value, sum_before
from rosterflow.operators.skew import join_salted, join_small, disable_broadcast
from rosterflow.scratch import materialize

CONSUMER_PARTITION_KEYS = ("consumer", *PARTITION_KEYS)

# Reads spanning fewer cells than this are exploded into all their cells, including empty ones.
_LONG_READ_CELLS = 16

_MIN_OFFSET = -(2**63)
_MAX_OFFSET = 2**63 - 1


def resume_offsets(reads: DataFrame) -> DataFrame:
    """Return each consumer's resume offset per partition: the end of its latest committed read."""
    return (
        reads.where(F.isnotnull("committed_at"))
        .groupBy(*CONSUMER_PARTITION_KEYS)
        .agg(
            F.max_by("until_offset", F.struct("committed_at", "read_id")).alias(
                "resume_offset"
            )
        )
    )


def consumer_lag(deliveries: DataFrame, reads: DataFrame) -> DataFrame:
    """Count pending and expired messages for each consumer and each partition of its topics."""
    consumer_offsets = materialize(
        deliveries.select(*PARTITION_KEYS)
        .distinct()
        .join(reads.select("consumer", "topic").distinct(), "topic")
        .join(resume_offsets(reads), list(CONSUMER_PARTITION_KEYS), "left")
    )
    # Pre-aggregate deliveries into cells before joining to consumers. Only cells containing a resume
    # offset keep one row per offset, so each aggregated row is either fully pending or not pending.
    split_cells = consumer_offsets.select(
        *PARTITION_KEYS,
        cell_index("resume_offset").alias("cell"),
        F.lit(True).alias("is_split"),
    )
    with_cell = deliveries.select(
        *PARTITION_KEYS,
        "msg_offset",
        "msg_time",
        cell_index("msg_offset").alias("cell"),
    )
    cells = (
        join_small(with_cell, split_cells.distinct(), [*PARTITION_KEYS, "cell"], "left")
        .groupBy(
            *PARTITION_KEYS,
            "cell",
            F.when(F.col("is_split"), F.col("msg_offset")).alias("part"),
        )
        .agg(
            F.min("msg_offset").alias("least"),
            F.max("msg_offset").alias("greatest"),
            F.bit_count(F.bit_or(offset_bit())).alias("messages"),
            F.min("msg_time").alias("oldest"),
        )
    )
    # Without a commit, a consumer starts at the earliest offset.
    is_pending = F.expr("resume_offset IS NULL OR least >= resume_offset")
    return (
        join_small(cells, consumer_offsets, PARTITION_KEYS, "inner")
        .groupBy(*CONSUMER_PARTITION_KEYS, "resume_offset")
        .agg(
            (F.max("greatest") + 1).alias("end_offset"),
            F.sum(F.when(is_pending, F.col("messages")).otherwise(0)).alias("pending"),
            F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_pending"),
            F.expr(
                "if(min(least) > resume_offset, min(least) - resume_offset, 0) AS expired"
            ),
        )
    )


def audit_reads(deliveries: DataFrame, reads: DataFrame) -> DataFrame:
    """Count the messages that were unread, read once and reread, per consumer and partition.

    A consumer's read boundaries split a partition into intervals. A running sum of +1/-1 deltas gives
    the number of reads covering an interval, and the cumulative message counts at its ends give its size.
    """
    boundaries = materialize(
        _with_preceding_message_count(_read_coverage_deltas(reads), deliveries)
    )
    intervals = (
        Sequences.by_offset(boundaries, CONSUMER_PARTITION_KEYS, ["offset"])
        .annotate(covering=sum_before("change"), below_start=lag_value("below"))
        .rows.withColumn("messages", F.expr("coalesce(below - below_start, 0)"))
    )
    coverage = intervals.groupBy(*CONSUMER_PARTITION_KEYS).agg(
        F.expr("sum(if(covering = 0, messages, 0)) AS unread"),
        F.expr("sum(if(covering = 1, messages, 0)) AS read_once"),
        F.expr("sum(if(covering > 1, messages, 0)) AS read_again"),
        F.expr("sum(greatest(covering - 1, 0) * messages) AS surplus_reads"),
    )
    attempts = reads.groupBy(*CONSUMER_PARTITION_KEYS).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.isnull("committed_at")).alias("uncommitted"),
    )
    return attempts.join(coverage, list(CONSUMER_PARTITION_KEYS))


def _read_coverage_deltas(reads: DataFrame) -> DataFrame:
    """Return the net change in a consumer's read coverage at each boundary, plus min and max offset sentinels."""
    delta = F.expr("int(from_offset < until_offset)")
    events = F.stack(
        F.lit(4),
        *(F.lit(_MIN_OFFSET), F.lit(0)),
        *(F.col("from_offset"), delta),
        *(F.col("until_offset"), -delta),
        *(F.lit(_MAX_OFFSET), F.lit(0)),
    )
    return (
        reads.select(*CONSUMER_PARTITION_KEYS, events.alias("offset", "change"))
        .groupBy(*CONSUMER_PARTITION_KEYS, "offset")
        .agg(F.sum("change").alias("change"))
    )


def _with_preceding_message_count(
    boundaries: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add ``below``: the number of messages in the partition before each boundary's offset."""
    ranges = present_ranges(deliveries).withColumnRenamed("range_start", "offset")
    combined = boundaries.unionByName(ranges, allowMissingColumns=True)
    return (
        Sequences.by_offset(combined, PARTITION_KEYS, ["offset"])
        .annotate(
            begun=sum_before(F.expr("range_end - offset")),
            reach=max_before("range_end"),
        )
        .rows.where(F.isnull("range_end"))
        .selectExpr(
            *boundaries.columns,
            "begun - if(reach > offset, reach - offset, 0) AS below",
        )
    )


def first_commits(deliveries: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the earliest ``committed_at`` of the reads covering each message, per consumer.

    Reads are split into segments that each lie within one 64-offset cell. Identical segments are merged,
    so a message joins to a bounded number of them no matter how often it was read.
    """
    committed = reads.where(
        "committed_at IS NOT NULL AND from_offset < until_offset"
    ).withColumns(
        {
            "first_cell": cell_index("from_offset"),
            "last_cell": cell_index(F.col("until_offset") - 1),
        }
    )
    is_long = F.col("last_cell") - F.col("first_cell") >= _LONG_READ_CELLS
    cells_to_explode = F.when(is_long, F.array("first_cell", "last_cell")).otherwise(
        F.sequence("first_cell", "last_cell")
    )
    read_cells = committed.select("*", F.explode(cells_to_explode).alias("cell"))
    max_cell_span = (
        committed.where(is_long).agg(F.expr("max(last_cell - first_cell)")).first()[0]
    )
    if max_cell_span:
        inner_cells = _inner_cells(
            committed.where(is_long), deliveries, levels=max_cell_span.bit_length()
        )
        read_cells = read_cells.unionByName(inner_cells, allowMissingColumns=True)
    cell_start = F.shiftleft("cell", CELL_BITS)
    segments = read_cells.groupBy(
        *CONSUMER_PARTITION_KEYS,
        "cell",
        F.greatest("from_offset", cell_start).alias("piece_first"),
        F.least(F.col("until_offset") - 1, cell_start + (2**CELL_BITS - 1)).alias(
            "piece_last"
        ),
    ).agg(F.min("committed_at").alias("committed_at"))
    return (
        deduplicate_messages(deliveries, "msg_time")
        .withColumn("cell", cell_index("msg_offset"))
        .join(disable_broadcast(segments), [*PARTITION_KEYS, "cell"])
        .where("msg_offset BETWEEN piece_first AND piece_last")
        .groupBy(*CONSUMER_PARTITION_KEYS, "cell", "msg_offset", "msg_time")
        .agg(F.min("committed_at").alias("committed_at"))
        .drop("cell")
    )


def _inner_cells(
    long_reads: DataFrame, deliveries: DataFrame, levels: int
) -> DataFrame:
    """Return the non-empty cells that lie strictly inside a read, with their commit times.

    As in a segment tree, a node at level k spans 2**k cells. A read needs at most two nodes
    per level and a cell lies in exactly one, so even a read of billions of offsets is cheap.
    """
    level = F.explode(F.lit(list(range(levels)))).alias("level")
    nodes = (
        long_reads.select("*", level)
        .withColumn("first_node", F.expr("shiftright(first_cell, level) + 1"))
        .withColumn("last_node", F.expr("shiftright(last_cell, level) - 1"))
        .where("first_node <= last_node")
        .withColumn("node", F.explode(F.array("first_node", "last_node")))
        .groupBy(*CONSUMER_PARTITION_KEYS, "level", "node")
        .agg(F.min("committed_at").alias("committed_at"))
    )
    cells = (
        materialize(
            deliveries.select(
                *PARTITION_KEYS, cell_index("msg_offset").alias("cell")
            ).distinct()
        )
        .select("*", level)
        .withColumn("node", F.expr("shiftright(cell, level)"))
    )
    covered_cells = join_salted(
        cells, disable_broadcast(nodes), [*PARTITION_KEYS, "level", "node"], "inner"
    )
    return covered_cells.select(*CONSUMER_PARTITION_KEYS, "committed_at", "cell")


def ingest_latency(deliveries: DataFrame, reads: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and maximum latency to first commit, per consumer and UTC day."""
    latencies = first_commits(deliveries, reads).select(
        "consumer",
        utc_date("msg_time").alias("msg_date"),
        micros_between("msg_time", "committed_at").alias("wait_us"),
    )
    percentiles = {"p50_us": 50, "p95_us": 95, "max_us": 100}
    summary = exact_percentiles(
        latencies, ["consumer", "msg_date"], "wait_us", percentiles
    )
    return summary.withColumnRenamed("count", "messages")

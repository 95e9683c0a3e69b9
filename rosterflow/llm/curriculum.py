"""Mix data sources according to target weights that change over the course of training.

A source's *schedule* lists its weight at evenly spaced times from the start of training (0) to the
end (1), interpolated linearly. Its integral is the source's share of the words. The source's documents
are queued in a pseudo-random order that repeats each epoch, and each is scheduled at the time when
the source's cumulative word demand reaches the document's midpoint. The last epoch is usually partial,
and is reordered to end on short documents so that a long one does not overshoot the source's target.

Each queue is hash-partitioned into blocks that are summed separately, so a large source does not become
a hot key. The sources table is never collected to the driver, and only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.documents import (
    restore_columns,
    stash_columns,
    text_or_empty,
    word_count,
)
from rosterflow.operators.sequences import Sequences, sum_before
from rosterflow.operators.skew import disable_broadcast
from rosterflow.scratch import materialize, self_cleaning

# Each source's queue has 2**14 blocks: 2 GB each if one source holds a third of 100 TB.
_BLOCK_BITS = 14


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign a ``schedule`` to each ``source`` round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = Sequences.of(
        sources.withColumns({"corpus": F.lit(0), "unnamed": F.isnull("source")}),
        keys=["corpus"],
        order=["unnamed", "source"],
    ).annotate(rank=sum_before(F.lit(1)))
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return ranked.rows.select(
        "source", schedule_array[F.col("rank") % len(schedules)].alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``taken`` and ``positions`` to every row.

    ``schedules`` has a ``source`` and a ``schedule`` of two or more non-negative weights. A total of
    ``budget`` times the corpus word count is allocated to the sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed. ``positions`` holds the training
    time of each occurrence of the row, and ``taken`` is their total word count. Documents are never split,
    so a source can miss its target by up to half a document, however long. Results are deterministic.

    Null is treated as a regular source, and sources without a schedule are not sampled. Rows with no
    words are never sampled. Every row counts as a document, including duplicates and rows without an id.
    Empty input gives empty output. Other columns pass through unless they collide with an output column.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    queued = docs.select(
        *stash_columns(docs),
        _source_key(),
        F.shiftright(doc_hash, 64 - _BLOCK_BITS).alias("block"),
        doc_hash.alias("ticket"),
        "doc_id",
        word_count(text_or_empty()).alias("size"),
    )
    blocks = _build_blocks(queued, schedules, budget, max_epochs)
    block_window = Window.partitionBy("source", "block").orderBy("ticket", "doc_id")
    cumulative_words = F.sum("size").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint_offsets = F.filter(
        F.array(
            *(
                _block_start_offset(epoch) + F.col("middle")
                for epoch in range(max_epochs)
            )
        ),
        lambda offset: (F.col("size") > 0) & (offset < F.col("target")),
    )
    planned = (
        queued.join(disable_broadcast(blocks), ["source", "block"])
        .withColumn("middle", cumulative_words - F.col("size") / 2)
        .withColumn(
            "positions",
            F.transform(
                midpoint_offsets,
                lambda offset: _time_at_share(offset / F.col("target")),
            ),
        )
        .withColumn("taken", F.col("size") * F.size("positions"))
    )
    return restore_columns(
        planned, "size", "source_size", "target", "taken", "positions"
    )


def expand_to_training_order(planned: DataFrame) -> DataFrame:
    """Explode the plan to one row per document and ``epoch``, globally sorted by ``position`` and ``doc_id``."""
    exploded = planned.select(
        *stash_columns(planned.drop("positions")),
        F.posexplode("positions").alias("epoch", "position"),
    )
    return restore_columns(exploded, "epoch", "position").orderBy("position", "doc_id")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


@self_cleaning
def _build_blocks(
    queued: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return one row per source and block, with its word offset (``before``) and the source-level columns."""
    blocks = materialize(
        queued.groupBy("source", "block").agg(F.sum("size").alias("words"))
    )
    source_sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        source_sizes.join(_integrate_schedules(schedules), "source", "left").fillna(
            {"weight": 0.0}
        )
    )
    with_targets = blocks.join(
        sources.withColumn("target", _target_words(sources, budget, max_epochs)),
        "source",
    )
    return _with_partial_epoch(with_targets.withColumn("before", _words_before())).drop(
        "words"
    )


def _words_before(*order_cols: Column) -> Column:
    """Sum the words in the source's preceding blocks, ordered by ``order_cols`` with ``block`` as tiebreaker."""
    return F.sum("words").over(
        Window.partitionBy("source").orderBy(*order_cols, "block")
    ) - F.col("words")


def _with_partial_epoch(blocks: DataFrame) -> DataFrame:
    """Add ``before_partial``, each block's word offset in the final, partial epoch.

    A block goes first if the target cannot be approached without it. Whole blocks follow in queue order
    while they fit, and the remainder is filled from the other blocks, smallest first.
    """
    block_size = F.col("words")
    source_size = F.col("source_size")
    partial_target = F.try_mod("target", "source_size")
    is_required = (source_size - block_size < partial_target) & (
        source_size < 2 * partial_target
    )
    start_if_fits = F.when(
        F.col("start") + block_size <= partial_target, F.col("start")
    )
    return (
        blocks.withColumn("start", _words_before(~is_required))
        .withColumn(
            "before_partial", _words_before(start_if_fits.asc_nulls_last(), block_size)
        )
        .drop("start")
    )


def _block_start_offset(epoch: int) -> Column:
    """Return the source's cumulative word count at the start of the row's block in the given epoch."""
    is_full_epoch = (epoch + 1) * F.col("source_size") <= F.col("target")
    return epoch * F.col("source_size") + F.when(
        is_full_epoch, F.col("before")
    ).otherwise(F.col("before_partial"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each schedule and add its cumulative trapezoidal integral (``areas``) and total area (``weight``)."""
    schedule = F.col("schedule")
    is_valid = (
        (F.col("count") == 1)
        & (F.size(schedule) > 1)
        & F.forall(schedule, lambda w: w >= 0)
    )
    validation_error = F.raise_error(
        "A source needs one schedule of two or more weights, none negative"
    )
    num_segments = F.size(schedule) - 1

    def integrate_up_to(weight: Column, index: Column) -> Column:
        total = F.aggregate(
            F.slice(schedule, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return (total - (schedule[0] + weight) / 2) / num_segments

    return (
        schedules.groupBy(_source_key())
        .agg(
            F.first(schedule.cast("array<double>")).alias("schedule"),
            F.count("*").alias("count"),
        )
        .select(
            "source",
            F.when(is_valid, schedule).otherwise(validation_error).alias("schedule"),
        )
        .withColumn("areas", F.transform(schedule, integrate_up_to))
        .withColumn("weight", F.col("areas")[num_segments])
    )


def _target_words(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute per-source word targets by water-filling: scale all weights up until the budget is allocated."""
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        # Sum as decimal so that the result does not depend on row order.
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
        ).first()
        next_scale = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return F.least(F.col("weight") * scale, cap.cast("double"))
        scale = next_scale


def _time_at_share(share: Column) -> Column:
    """Return the training time at which a source reaches ``share`` of its target. ``share`` must be positive."""
    num_segments = F.size("schedule") - 1
    target_area = share * F.col("weight")
    segment = F.size(F.filter("areas", lambda area: area < target_area)) - 1
    residual = (target_area - F.col("areas")[segment]) * num_segments
    w0 = F.col("schedule")[segment]
    w1 = F.col("schedule")[segment + 1]
    # Solve w0 * x + (w1 - w0) * x**2 / 2 = residual, in a form that also holds when the weight is constant.
    segment_fraction = (
        2
        * residual
        / (w0 + F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) * residual, F.lit(0.0))))
    )
    return (segment + segment_fraction) / num_segments

"""Window functions over sequences that are too long for one task.

A standard window sorts all rows for a key in a single task. This module splits each key's rows
into consecutive blocks, evaluates the window within each block, and combines the result with
per-block aggregates that carry values across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterflow.operators.skew import build_hot_key_predicate
from rosterflow.scratch import materialize
from rosterflow.session import get_shuffle_partitions

_BLOCK = "_block"
_OFFSET_BLOCK_BITS = 16


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over all rows preceding the current row, or all rows following it."""

    value: Column | str
    over: Callable[[Column | str, WindowSpec, Sequence[str]], Column]
    summary: Callable[[Column | str, Column], Column]
    combine: Callable[[str, str], Column]


def _preceding_window(window: WindowSpec, order: Sequence[str | Column]) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column | str) -> WindowAggregate:
    """Compute the sum over preceding rows, or 0 if there are none."""
    return WindowAggregate(
        value,
        over=lambda v, window, order: F.coalesce(
            F.sum(v).over(_preceding_window(window, order)), F.lit(0)
        ),
        summary=lambda v, sort_key: F.sum(v),
        combine=lambda in_block, cross_block: F.col(in_block)
        + F.coalesce(cross_block, F.lit(0)),
    )


def max_before(value: Column | str) -> WindowAggregate:
    """Compute the maximum non-null value over preceding rows."""
    return WindowAggregate(
        value,
        over=lambda v, window, order: F.max(v).over(_preceding_window(window, order)),
        summary=lambda v, sort_key: F.max(v),
        combine=F.greatest,
    )


def min_after(value: Column | str) -> WindowAggregate:
    """Compute the minimum non-null value over following rows."""
    return WindowAggregate(
        value,
        over=lambda v, window, order: F.min(v).over(
            _preceding_window(window, [*map(F.desc, order)])
        ),
        summary=lambda v, sort_key: F.min(v),
        combine=F.least,
    )


def lag_value(value: Column | str) -> WindowAggregate:
    """Get the value from the previous row. ``value`` must never be null."""
    return WindowAggregate(
        value,
        over=lambda v, window, order: F.lag(v).over(window.orderBy(*order)),
        summary=F.max_by,
        combine=F.coalesce,
    )


def lead_value(value: Column | str) -> WindowAggregate:
    """Get the value from the next row. ``value`` must never be null."""
    return WindowAggregate(
        value,
        over=lambda v, window, order: F.lead(v).over(window.orderBy(*order)),
        summary=F.min_by,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped into one ordered sequence per key. Construct with ``of`` or ``by_offset``."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Create sequences ordered by any columns. Keys must be non-null, and tie order is nondeterministic.

        Only hot keys are split into blocks, using range partitioning. The result is checkpointed
        because the sampled boundaries must be the same for every stage and retry that reads it.
        """
        is_hot_key = build_hot_key_predicate(df, keys)
        if is_hot_key is None:
            return cls(df, keys, order)
        # Break ties by input partition ID so that even large groups of identical rows are split.
        partitioned = (
            df.where(is_hot_key)
            .withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(
                get_shuffle_partitions(df.sparkSession), *keys, *order, "_origin"
            )
        )
        hot_blocks = materialize(
            partitioned.drop("_origin").withColumn(_BLOCK, F.spark_partition_id())
        )
        return cls(
            hot_blocks.unionByName(df.where(~is_hot_key), allowMissingColumns=True),
            keys,
            order,
        )

    @classmethod
    def by_offset(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Create sequences whose first order column is an offset with few duplicates per key.

        Each block is a fixed offset range, so no data scan is needed to find the boundaries.
        """
        blocked = df.withColumn(_BLOCK, F.shiftright(order[0], _OFFSET_BLOCK_BITS))
        # Spark infers this filter for the block aggregates. Applying it to both join sides lets them share a shuffle.
        not_null_filter = " AND ".join(
            f"{name} IS NOT NULL" for name in (*keys, _BLOCK)
        )
        return cls(blocked.where(not_null_filter), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal block ID."""
        return self.blocked.drop(_BLOCK)

    def where(self, condition: Column) -> "Sequences":
        """Filter the rows, reusing the existing blocks and their shuffle."""
        return replace(self, blocked=self.blocked.where(condition))

    def annotate(self, **aggregates: WindowAggregate) -> "Sequences":
        """Add one column per window aggregate."""
        has_blocks = _BLOCK in self.blocked.columns
        block_keys = [*self.keys, _BLOCK] if has_blocks else list(self.keys)
        window = Window.partitionBy(*block_keys)
        df = self.blocked.withColumns(
            {
                name: agg.over(agg.value, window, self.order)
                for name, agg in aggregates.items()
            }
        )
        if has_blocks:
            combined = {
                name: agg.combine(name, f"_far_{name}")
                for name, agg in aggregates.items()
            }
            df = (
                df.join(self._carried(aggregates), block_keys, "left")
                .withColumns(combined)
                .select(df.columns)
            )
        return replace(self, blocked=df)

    def _carried(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """For each block, evaluate the aggregates over the same key's preceding or following blocks."""
        sort_key = F.struct(*self.order)
        window = Window.partitionBy(*self.keys)
        return (
            self.blocked.where(F.isnotnull(_BLOCK))
            .groupBy(*self.keys, _BLOCK)
            .agg(
                *(
                    agg.summary(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select(
                *self.keys,
                _BLOCK,
                *(
                    agg.over(name, window, [_BLOCK]).alias(f"_far_{name}")
                    for name, agg in aggregates.items()
                ),
            )
        )

"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.skew import join_small
from rosterflow.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bin_bits: int = 20,
) -> DataFrame:
    """Return each group's ``count`` and a nearest-rank percentile column per entry in ``percentiles``.

    ``value_col`` must contain non-null integers. A histogram locates the bin of each target rank,
    and only the distinct values in those bins are sorted. A bin spans ``2**bin_bits`` integers,
    by default about one second for values in microseconds.
    """
    binned = materialize(df.select(*group_cols, value_col))
    binned = binned.withColumn("bin", F.shiftright(value_col, bin_bits))
    group_window = Window.partitionBy(*group_cols)
    target_bins = materialize(
        binned.groupBy(*group_cols, "bin")
        .agg(F.count("*").alias("size"))
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("bin")) - F.col("size")
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank", F.expr("(percent * total + 99) div 100 - below"))
        .where("rank BETWEEN 1 AND size")
        .select(*group_cols, "bin", "percent", "rank", "total")
    )
    value_window = Window.partitionBy(*group_cols, "percent").orderBy(value_col)
    return (
        join_small(binned, target_bins, [*group_cols, "bin"], "inner")
        .groupBy(*group_cols, "percent", "rank", "total", value_col)
        .count()
        .withColumn("reached", F.sum("count").over(value_window))
        .where("reached >= rank")
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("count"),
            *(
                F.min(F.when(F.col("percent") == percentile, F.col(value_col))).alias(
                    name
                )
                for name, percentile in percentiles.items()
            ),
        )
    )

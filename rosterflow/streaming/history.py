"""History lookups without a watermark: each micro-batch reads only the history it can affect."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.times import to_micros, time_bucket, utc_date
from rosterflow.operators.skew import narrowed_to
from rosterflow.sources.folders import MergeOnReadTable


def get_related_history(
    history: MergeOnReadTable,
    batch_df: DataFrame,
    time_col: str,
    bucket_size: timedelta,
) -> DataFrame:
    """Return history rows that share a ``digest`` with a batch row in the same or an adjacent time bucket.

    The result may include extra rows. ``history`` must be partitioned by ``day``, and ``bucket_size``
    must divide a day evenly. Only the relevant partitions are listed, and each is scanned only from its
    first relevant bucket to its last. The collect to the driver is bounded at one row per day.
    """
    bucket = time_bucket(time_col, bucket_size)
    join_key = F.xxhash64("digest", "slot")
    lookup_buckets = batch_df.select(
        "digest", F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
    )
    bucket_start = F.col("slot") * to_micros(bucket_size)
    daily_ranges = (
        lookup_buckets.groupBy(
            utc_date(F.timestamp_micros(bucket_start)).cast("string")
        )
        .agg(F.min(bucket_start), F.max(bucket_start) + to_micros(bucket_size))
        .collect()
    )
    predicates = [
        f"{time_col} >= timestamp_micros({start}) AND {time_col} < timestamp_micros({end})"
        for _, start, end in daily_ranges
    ]
    history_df = history.appended_in(f"day={day}" for day, _, _ in daily_ranges).where(
        " OR ".join(predicates) or "false"
    )
    keyed_df = history_df.withColumn("slot", bucket).withColumn("key", join_key)
    return narrowed_to(
        keyed_df, lookup_buckets.withColumn("key", join_key), "key"
    ).select(history_df.columns)

"""Deduplication of versioned records by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the full record with the highest version for each key. Null versions sort lowest.

    Partial aggregation runs before the shuffle, so a hot key sends only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*version_cols))
    return (
        df.groupBy(*keys).agg(latest_record.alias("_winner")).select(*keys, "_winner.*")
    )

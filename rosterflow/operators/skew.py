"""Skew handling for data concentrated in one key, such as a test account, or in one file."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.schemas import quoted
from rosterflow.session import get_shuffle_partitions

_log = logging.getLogger(__name__)

# Minimum row count for a key to be considered hot.
HOT_KEY_ROWS_SETTING = "spark.rosterflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Maximum row count for the broadcast side of a join.
BROADCAST_ROWS_SETTING = "spark.rosterflow.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Any key outside the top 10,000 has less than 0.01% of the rows, which a single task can handle.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 100
_NUM_SALTS = 1024

# Bloom filter size in 64-bit words. The false positive rate is 1% at five million keys.
_FILTER_WORDS = 2**20

_SMALL_INPUT_BYTES = 16 * 1024**2
_PARSED_BYTES_PER_TASK = 512 * 1024


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the cores before parsing. Larger input is not shuffled.

    Spark reads a small file in one task, though it may hold tens of thousands of compressed documents.
    """
    if df.isStreaming:
        return df
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_partitions = min(
        size_bytes // _PARSED_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _SMALL_INPUT_BYTES
        else df
    )


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching hot keys, or return None if there are none.

    A hot key fills at least half of an average shuffle partition. Hot keys are estimated from a
    sample and stored as hashes. They only affect partitioning, so a wrong estimate cannot change a result.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    hash_expr = f"xxhash64({', '.join(keys)})"
    # The rollup adds the total sample size under a null digest.
    sample_counts = dict(
        df.sample(fraction, seed=0)
        .selectExpr(f"{hash_expr} AS digest")
        .rollup("digest")
        .count()
        .where(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS + 1)
    )
    samples_per_partition = sample_counts.pop(None, 0) / get_shuffle_partitions(spark)
    hot_hashes = [
        f"{key_hash}L"
        for key_hash, count in sample_counts.items()
        if count >= samples_per_partition / 2
    ]
    if not hot_hashes:
        return None
    _log.info("Spreading %d hot values of %s", len(hot_hashes), ", ".join(keys))
    return F.expr(f"{hash_expr} IN ({', '.join(hot_hashes)})")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for input whose size Spark underestimates, such as exploded rows or compressed arrays."""
    return df.hint("merge")


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with few rows per key, salting the hot keys.

    A hot key's rows are spread over many tasks, and only its lookup rows are replicated per salt.
    ``how`` is inner, left, left_semi or left_anti. Detecting hot keys takes an extra scan of ``df``,
    unless ``sample_from`` provides a cheaper source of the same keys.
    """
    is_hot_key = build_hot_key_predicate(
        df if sample_from is None else sample_from, join_keys
    )
    if is_hot_key is None:
        return df.join(lookup_df, list(join_keys), how)
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), F.lit(_NUM_SALTS))
    salt_values = F.sequence(F.lit(0), F.when(is_hot_key, _NUM_SALTS - 1).otherwise(0))
    replicated_df = disable_broadcast(
        lookup_df.withColumn("_salt", F.explode(salt_values))
    )
    salted_df = df.withColumn("_salt", F.when(is_hot_key, salt).otherwise(0))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def join_small(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    collected_from: DataFrame | None = None,
) -> DataFrame:
    """Join to a narrow lookup table that is expected to be small, such as one row per partition.

    Use a broadcast join if the lookup's row count is within the threshold, and a salted join
    otherwise. If the lookup holds collected arrays, pass their source rows as ``collected_from``
    to count those instead.
    """
    if _fits_broadcast(lookup_df if collected_from is None else collected_from):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return join_salted(df, lookup_df, join_keys, how)


def narrowed_to(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` to the rows whose key may occur in the batch, allowing false positives.

    Other rows are dropped during the scan, which avoids shuffling the whole table. The Bloom
    filter has a fixed size, so a huge batch only raises its false positive rate.
    """
    return split_by_batch_keys(df, batch_df, key)[0]


def split_by_batch_keys(
    df: DataFrame, batch_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, using a Bloom filter of the batch's keys."""
    key_hash = F.xxhash64(F.col(key).cast(df.schema[key].dataType))
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    mask = F.lit(0)
    for shift in (40, 46, 52, 58):
        # A 64-bit shift uses only the low six bits of the shift distance.
        bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        mask = mask.bitwiseOR(bit)
    bloom_df = F.broadcast(
        batch_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == bloom_df["_word"]) & (
        mask.bitwiseAND(bloom_df["_bits"]) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def exclude_keys(
    df: DataFrame, excluded_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Anti join a large table, using a Bloom filter so that only possible matches are shuffled."""
    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in join_keys)
    ).alias("_keys")
    candidates_df, unmatched_df = split_by_batch_keys(
        df.select("*", key_hash), excluded_df.select(key_hash), "_keys"
    )
    false_positives_df = join_small(
        candidates_df, excluded_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return unmatched_df.unionByName(false_positives_df).drop("_keys")


def _fits_broadcast(df: DataFrame) -> bool:
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return df.count() <= max_rows

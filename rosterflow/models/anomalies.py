"""Unsupervised anomaly detection for messages, using feature histograms.

Features are coarse, such as a message's JSON keys or the punctuation of one field. A value's
surprisal measures, in bits, how much rarer it is than the feature's mode, and a message's score
is the sum over its features (Goldstein and Dengel, "Histogram-based outlier score", 2012).
Values are hashed into a fixed number of bins, which bounds the model size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.messages import decode_messages, deduplicate_messages
from rosterflow.schemas import POSITION, PROFILE_FIELDS
from rosterflow.scratch import materialize

_NUM_BINS = 2**12
_SPREAD_MULTIPLIER = 6
_MIN_BITS = 2.0

# Letters and digits of any script. Masking them leaves a text's punctuation and symbols.
_WORD_PATTERN = r"[\p{javaLetterOrDigit}\p{M}]+"


def score_messages(deliveries: DataFrame) -> DataFrame:
    """Return each message's position and time, with its anomaly ``score`` and ``rarest_trait``."""
    features = _feature_expressions()
    bins_sql = ", ".join(
        f"if({condition}, smallint(pmod(xxhash64({value}), {_NUM_BINS})), NULL)"
        for condition, value in features.values()
    )
    messages = deduplicate_messages(
        decode_messages(deliveries), "msg_time", F.expr(f"array({bins_sql}) AS bins")
    )
    observations = (
        materialize(messages)
        .select(*POSITION, "msg_time", F.posexplode("bins").alias("trait", "bin"))
        .where(F.isnotnull("bin"))
    )
    max_bin_count = F.max("count").over(Window.partitionBy("trait"))
    # Small enough to broadcast: at most _NUM_BINS rows for each of about two dozen features.
    model = (
        observations.groupBy("trait", "bin")
        .count()
        .select(
            "trait", "bin", F.log2(max_bin_count / F.col("count")).alias("surprise")
        )
    )
    return (
        observations.join(F.broadcast(model), ["trait", "bin"])
        .groupBy(*POSITION, "msg_time")
        .agg(
            F.sum("surprise").alias("score"),
            F.lit(list(features))[F.max_by("trait", "surprise")].alias("rarest_trait"),
        )
    )


def detect_anomalies(
    deliveries: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Return all messages by descending score, flagging those above the threshold as ``is_unusual``.

    The default threshold is the median score plus six times the distance from the lower quartile to
    the median, with a minimum margin of two bits. It depends only on the lower half of the scores,
    so a producer that floods the topic masks neither its own anomalies nor others.
    """
    scored = materialize(score_messages(deliveries))
    if threshold is None:
        counts = scored.groupBy(F.round("score", 2).alias("score")).count()
        q1, median = (
            F.percentile("score", quantile, F.col("count")) for quantile in (0.25, 0.5)
        )
        threshold = counts.select(
            median + F.greatest(_SPREAD_MULTIPLIER * (median - q1), F.lit(_MIN_BITS))
        ).scalar()
    return scored.withColumn("is_unusual", F.col("score") > threshold).orderBy(
        F.desc("score"), *POSITION
    )


def _feature_expressions() -> dict[str, tuple[str, str]]:
    """Map each feature name to two SQL expressions: the condition under which it applies, and its value.

    Per-field features skip null fields. Otherwise empty messages, which a fixed rule already
    catches, would be scored once per field and dominate the results.
    """

    def log2_bucket(size_expr: str) -> str:
        return f"floor(log2({size_expr} + 1))"

    null_flags = ", ".join(f"{name} IS NULL" for name in PROFILE_FIELDS)
    features = {
        "size": ("true", log2_bucket("octet_length(msg_value)")),
        "keys": (
            "true",
            f"readable, {null_flags}, sort_array(json_object_keys(string(msg_value)))",
        ),
        "message key": ("true", "msg_key IS NULL, string(msg_key) = username"),
    }
    for name in PROFILE_FIELDS:
        layout = (
            f"regexp_replace({name}, r'{_WORD_PATTERN}', 'w'), {name} RLIKE '[0-9]'"
        )
        features[f"{name} layout"] = (f"{name} IS NOT NULL", layout)
        features[f"{name} length"] = (
            f"{name} IS NOT NULL",
            log2_bucket(f"length({name})"),
        )
    return features

"""Duplicate user detection with logistic regression on field agreement.

Each field of a pair is unknown, different, close or equal. This agreement pattern is symmetric,
and there are far fewer patterns than pairs, so the model is fitted on patterns weighted by
count and the cost of fitting barely depends on the size of the training set.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import extract_digits, is_missing, normalize_key
from rosterflow.operators.skew import join_salted
from rosterflow.schemas import PROFILE_FIELDS
from rosterflow.scratch import materialize

_UNKNOWN, _DIFFERENT, _CLOSE, _EQUAL = range(4)
_MAX_FUZZY_EDITS = 2
_REGULARIZATION = 0.01


def compute_field_agreement(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Add an agreement level column named after each profile field, keeping pairs whose users both exist."""

    def join_user(df: DataFrame, side: str) -> DataFrame:
        lookup = users.select("id", F.struct(*PROFILE_FIELDS)).toDF(
            f"{side}_id", f"{side}_user"
        )
        return join_salted(df, lookup, [f"{side}_id"], "inner", sample_from=pairs)

    joined = join_user(join_user(pairs, "left"), "right")
    return joined.select(
        *pairs.columns, *(_agreement_level(name).alias(name) for name in PROFILE_FIELDS)
    )


def fit(training: DataFrame) -> Column:
    """Fit a model that predicts ``same_person`` from agreement levels, and return its scoring expression.

    If either class is absent from the training data, every score is 0.5.
    """
    patterns = materialize(
        training.groupBy(
            *PROFILE_FIELDS, F.col("same_person").cast("double").alias("label")
        )
        .agg(F.count("*").cast("double").alias("weight"))
        .sortWithinPartitions(*PROFILE_FIELDS, "label")
    )
    if patterns.select("label").distinct().count() < 2:
        return F.lit(0.5)
    indicators = [
        f"double({name} = {level})"
        for name in PROFILE_FIELDS
        for level in (_DIFFERENT, _CLOSE, _EQUAL)
    ]
    encoded = patterns.selectExpr(
        "label", "weight", *(f"{expr} AS sign_{i}" for i, expr in enumerate(indicators))
    )
    features = VectorAssembler(
        inputCols=encoded.columns[2:], outputCol="features"
    ).transform(encoded)
    model = LogisticRegression(weightCol="weight", regParam=_REGULARIZATION).fit(
        features
    )
    terms = (
        f"{weight:.17e}D * {indicator}"
        for weight, indicator in zip(model.coefficients, indicators)
    )
    return 1 / (1 + F.exp(-(F.expr(" + ".join(terms)) + model.intercept)))


def score_pairs(
    pairs: DataFrame, users: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Score every pair. Unlabelled pairs and a holdout fraction of the rest are excluded from training."""
    held_out = F.isnull("same_person") | (F.col("pair_id") % hold_out_every == 0)
    agreements = materialize(
        compute_field_agreement(pairs, users)
        .drop("left_id", "right_id")
        .withColumn("held_out", held_out)
    )
    score = fit(agreements.where("NOT held_out"))
    scored = agreements.select("pair_id", "held_out", score.alias("score"))
    return scored.withColumn("predicted_same", F.col("score") >= 0.5)


def _agreement_level(field: str) -> Column:
    """Return a pair's agreement level for a field, ignoring case, surrounding spaces and phone punctuation."""
    left = F.col(f"left_user.{field}")
    right = F.col(f"right_user.{field}")
    if field == "phone":
        left = extract_digits(left)
        right = extract_digits(right)
    edit_distance = F.levenshtein(
        normalize_key(left), normalize_key(right), _MAX_FUZZY_EDITS
    )
    # levenshtein returns -1 when the distance exceeds _MAX_FUZZY_EDITS.
    fuzzy_level = F.expr(f"array({_DIFFERENT}, {_EQUAL}, {_CLOSE})")[
        F.signum(edit_distance).cast("int") + 1
    ]
    return (
        F.when(is_missing(left) | is_missing(right), _UNKNOWN)
        .when(left == right, _EQUAL)
        .otherwise(fuzzy_level)
    )

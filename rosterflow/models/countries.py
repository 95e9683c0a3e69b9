"""Country inference with Naive Bayes over name, postcode and phone features.

The model is a table of counts per feature and country. It stays distributed, so there is no limit
on the number of countries it can learn. Users with identical features are scored once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.addresses import extract_country
from rosterflow.functions.text import format_mask
from rosterflow.operators.skew import join_salted, join_small
from rosterflow.scratch import materialize

_SMOOTHING = 0.01


def infer_countries(users: DataFrame, held_out_suffixes: str = "012") -> DataFrame:
    """Return each id with the country from its address and the country predicted without the address.

    Users without a country, and those whose id ends in one of ``held_out_suffixes``, are excluded
    from training. The latter serve as the evaluation set.
    """
    held_out = F.isnull("country") | F.substring("id", -1, 1).isin(*held_out_suffixes)
    examples = users.select(
        "id",
        extract_country("address").alias("country"),
        _extract_features().alias("clues"),
    )
    examples = materialize(examples.withColumn("held_out", held_out))
    training = examples.where("NOT held_out")
    feature_counts = materialize(
        training.withColumn("clue", F.explode("clues"))
        .groupBy("clue", "country")
        .count()
    )
    country_totals = materialize(
        training.groupBy("country").agg(
            F.count("*").alias("users"), F.sum(F.size("clues")).alias("all_clues")
        )
    )
    most_common_country = country_totals.select(
        F.max_by("country", F.struct("users", "country"))
    ).scalar()
    predictions = _predict_countries(
        examples.select("clues").distinct(), feature_counts, country_totals
    )
    return join_salted(examples, predictions, ["clues"], "left").select(
        "id",
        "country",
        "held_out",
        F.coalesce("predicted", most_common_country).alias("predicted_country"),
    )


def _predict_countries(
    feature_sets: DataFrame, feature_counts: DataFrame, country_totals: DataFrame
) -> DataFrame:
    """Predict the most likely country for each ``clues`` array, among those seen with any of its features."""

    def to_fixed_point(log_value: Column) -> Column:
        """Scale to integer millionths, so sums are order-independent and ties break deterministically."""
        return F.round(log_value * 1e6).cast("long")

    features = feature_sets.select("clues", F.explode("clues").alias("clue"))
    evidence = (
        join_small(features, feature_counts, ["clue"], "inner")
        .groupBy("clues", "country")
        .agg(
            F.sum(to_fixed_point(F.log1p(F.col("count") / _SMOOTHING))).alias(
                "evidence"
            )
        )
    )
    vocab_size = feature_counts.select(F.count_distinct("clue")).scalar()
    baseline_score = F.log("users") - F.size("clues") * F.log(
        F.col("all_clues") / _SMOOTHING + vocab_size
    )
    scored = join_small(evidence, country_totals, ["country"], "inner").withColumn(
        "score", to_fixed_point(baseline_score) + F.col("evidence")
    )
    return scored.groupBy("clues").agg(
        F.max_by("country", F.struct("score", "country")).alias("predicted")
    )


def _extract_features() -> Column:
    """Build tokens that tend to vary by country: postcode and phone formats, last name and non-ASCII letters."""
    full_name = F.concat_ws(" ", "first_name", "last_name")
    leading_zero = F.when(F.col("postcode").startswith("0"), "zero")
    postcode = F.concat_ws(" ", leading_zero, format_mask("postcode"))
    phone = format_mask(F.trim("phone"))
    scalar_features = {
        "postcode": postcode,
        "phone": phone,
        "both": F.concat_ws("|", postcode, phone),
        "family": F.col("last_name"),
    }
    tokens = F.array(
        *(
            F.concat_ws(":", F.lit(name), value)
            for name, value in scalar_features.items()
        )
    )
    non_ascii_chars = F.array_distinct(
        F.regexp_extract_all(full_name, F.lit(r"[^\x00-\x7f]"), 0)
    )
    return F.concat(tokens, non_ascii_chars)

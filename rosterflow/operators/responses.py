"""Flatten API responses into profiles, using row-level transformations that also support streaming."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.addresses import format_address
from rosterflow.functions.text import matching_condition_names
from rosterflow.functions.variants import (
    evaluate_once,
    get_variant_field,
    with_strict_json,
)
from rosterflow.operators.skew import repartition_if_small
from rosterflow.schemas import PROFILE_FIELDS

# JSON paths of the profile fields and the five address components in an API result.
FIELD_PATHS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "postcode": "location.postcode",
    "email": "email",
    "username": "login.username",
    "dob": "dob.date",
    "registered_date": "registered.date",
    "phone": "phone",
    "picture": "picture.medium",
}
ADDRESS_PATHS = (
    "location.street.number",
    "location.street.name",
    "location.city",
    "location.state",
    "location.country",
)
REQUIRED_PATHS = (*FIELD_PATHS.values(), *ADDRESS_PATHS)


def with_first_result(responses: DataFrame) -> DataFrame:
    """Add the parsed body as ``document`` and the first element of its results as ``result``.

    Both are variant columns, and are null if they cannot be extracted from the body.
    """
    parsed = _with_parsed_body(responses)
    return parsed.withColumn("result", get_variant_field("document", "$.results[0]"))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate each response and add the profile fields of its first result.

    ``reason`` is null for a valid response, and otherwise invalid_json, no_result or
    missing_field. For missing_field, ``missing_paths`` lists the missing paths. An explicit JSON
    null in a leaf field counts as present, and the HTTP status is ignored.
    """
    is_incomplete = (F.col("absent") != "") & F.isnotnull("result")
    reason = (
        F.when(F.col("absent") == "", None)
        .when(is_incomplete, "missing_field")
        .when(F.isnotnull("document"), "no_result")
        .otherwise("invalid_json")
    )
    return _extract_required_paths(with_first_result(responses)).select(
        *responses.columns,
        reason.alias("reason"),
        F.when(is_incomplete, F.col("absent")).alias("missing_paths"),
        *_profile_columns(),
    )


def flatten_profiles(
    responses: DataFrame, keep: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Return the ``keep`` columns followed by the flattened profile for each valid response."""
    return (
        validate_responses(responses)
        .where(F.isnull("reason"))
        .select(*keep, *PROFILE_FIELDS)
    )


def flatten_all_results(responses: DataFrame) -> DataFrame:
    """Return one flattened profile per complete result, with its array index as result_index."""
    exploded = _with_parsed_body(responses).select(
        "response_id", F.posexplode(_results_array()).alias("result_index", "result")
    )
    complete_results = _extract_required_paths(exploded).where(F.col("absent") == "")
    return complete_results.select("response_id", "result_index", *_profile_columns())


def count_documents(lines: DataFrame, by: str) -> DataFrame:
    """Count valid and invalid JSON bodies, bodies with results, and total results per group."""
    parsed = _with_parsed_body(lines).select(
        by,
        F.isnotnull("document").alias("valid"),
        F.array_size(_results_array()).alias("held"),
    )
    return parsed.groupBy(by).agg(
        F.count("*").alias("lines"),
        F.count_if("valid").alias("valid_json"),
        F.count_if(~F.col("valid")).alias("invalid_json"),
        F.count_if(F.col("held") > 0).alias("with_result"),
        F.coalesce(F.sum("held"), F.lit(0)).alias("results"),
    )


def _with_parsed_body(responses: DataFrame) -> DataFrame:
    return with_strict_json(repartition_if_small(responses), "body", "document")


def _results_array() -> Column:
    return F.try_variant_get("document", "$.results", "array<variant>")


def _extract_required_paths(df: DataFrame) -> DataFrame:
    """Extract all required paths from ``result`` in one pass, and list missing paths in ``absent``."""
    leaves = F.col("result").try_cast(_build_variant_schema(REQUIRED_PATHS))
    missing_paths = matching_condition_names(
        {path: f"leaves.{path} IS NULL" for path in REQUIRED_PATHS}
    )
    return df.withColumn("leaves", evaluate_once(leaves)).withColumn(
        "absent", missing_paths
    )


def _build_variant_schema(paths: Sequence[str]) -> str:
    """Build the DDL for a nested struct with a variant field at each dotted path."""
    if not any(paths):
        return "variant"
    subpaths = defaultdict(list)
    for path in paths:
        key, _, rest = path.partition(".")
        subpaths[key].append(rest)
    return f"struct<{', '.join(f'{key}: {_build_variant_schema(rest)}' for key, rest in subpaths.items())}>"


def _profile_columns() -> list[Column]:
    def extract_string(path: str) -> Column:
        return F.expr(f"string(leaves.{path})")

    columns = {name: extract_string(path) for name, path in FIELD_PATHS.items()}
    columns["address"] = format_address(*map(extract_string, ADDRESS_PATHS))
    return [columns[name].alias(name) for name in PROFILE_FIELDS]

"""Discover the keys and types in JSON documents, including those outside the fixed schemas.

Most documents share their schema with many others, so they are grouped by schema first and
only one sample per group is traversed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.variants import (
    allow_duplicate_keys,
    evaluate_once,
    json_type,
    variant_to_map,
)
from rosterflow.operators.messages import JSON_OPTIONS, deduplicate_messages
from rosterflow.operators.responses import REQUIRED_PATHS, with_first_result
from rosterflow.schemas import PROFILE_FIELDS
from rosterflow.scratch import materialize

_LEVELS_PER_PASS = 4


def summarize_message_keys(deliveries: DataFrame) -> DataFrame:
    """Return the message count and time range for each top-level key and JSON type in a topic."""
    allow_duplicate_keys(deliveries.sparkSession)
    document = F.from_json(F.col("msg_value").cast("string"), "variant", JSON_OPTIONS)
    types_by_key = F.transform_values(
        variant_to_map(F.col("document")), lambda _, value: F.schema_of_variant(value)
    )
    parsed = deliveries.withColumn("document", evaluate_once(document))
    schema_stats = (
        deduplicate_messages(
            parsed, "msg_time", F.map_entries(types_by_key).alias("layout")
        )
        .groupBy("layout")
        .agg(*_occurrence_aggregates("msg_time"))
    )
    return (
        schema_stats.select("*", F.inline("layout"))
        .groupBy(
            F.col("key").alias("json_key"), json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.sum("n").alias("messages"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
        )
        .withColumn("in_schema", F.col("json_key").isin("id", *PROFILE_FIELDS))
    )


def summarize_response_paths(responses: DataFrame) -> DataFrame:
    """Summarize the nested paths and JSON types of first results, flagging paths used in flattening."""
    schema_stats = (
        with_first_result(responses)
        .groupBy(F.schema_of_variant("result").alias("layout"))
        .agg(
            *_occurrence_aggregates("requested_at"),
            F.any_value("result").alias("example")
        )
        .drop("layout")
    )
    return (
        _with_paths(schema_stats, "example")
        .select("n", "first", "last", F.inline("paths"))
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("n").alias("responses"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("is_used", F.col("json_path").isin(*REQUIRED_PATHS))
    )


def _occurrence_aggregates(time_col: str) -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
    ]


def _with_paths(df: DataFrame, variant_col: str) -> DataFrame:
    """Replace a variant column with ``paths``, the distinct paths and types of its keys at any depth."""
    root = F.array(
        F.struct(
            F.lit(None).cast("string").alias("path"), F.col(variant_col).alias("value")
        )
    )
    empty_paths = F.array().cast("array<struct<json_path: string, json_type: string>>")
    pending = df.withColumns({"frontier": root, "paths": empty_paths}).drop(variant_col)
    completed = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            pending = _expand_frontier(pending)
        pending = materialize(pending)
        completed.append(pending.where("size(frontier) = 0"))
        pending = pending.where("size(frontier) > 0")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, completed).drop("frontier")


def _expand_frontier(df: DataFrame) -> DataFrame:
    """Advance the breadth-first traversal by one level and record the child paths."""

    def get_children(parent: Column) -> Column:
        return F.transform(
            F.map_entries(variant_to_map(parent["value"])),
            lambda child: F.struct(
                F.concat_ws(".", parent["path"], child["key"]).alias("path"),
                child["value"].alias("value"),
            ),
        )

    def describe_node(node: Column) -> Column:
        node_type = json_type(F.schema_of_variant(node["value"]))
        return F.struct(node["path"].alias("json_path"), node_type.alias("json_type"))

    next_frontier = F.flatten(F.array_compact(F.transform("frontier", get_children)))
    return df.withColumn("frontier", evaluate_once(next_frontier)).withColumn(
        "paths", F.array_union("paths", F.transform("frontier", describe_node))
    )

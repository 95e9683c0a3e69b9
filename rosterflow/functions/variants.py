"""Helpers for handling JSON with an unknown schema as Spark variants.

Unlike a struct of strings, a variant distinguishes a missing key from a null value and a number
from a numeric string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into each predicate pushed down past it. For JSON
    parsing, that costs an extra parse per predicate. The generator acts as a pushdown barrier.
    """
    return F.explode(F.array(value))


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def get_variant_field(document: Column | str, path: str) -> Column:
    """Return the variant at a JSON path. The result is SQL null only if the path does not exist."""
    return F.try_variant_get(document, path, "variant")


def variant_to_map(document: Column) -> Column:
    """Cast a variant object to a map, returning null for non-object values."""
    return document.try_cast("map<string, variant>")


def json_type(schema: Column) -> Column:
    """Map a variant's schema to its JSON type: string, number, boolean, null, object or array."""
    spark_type = F.substring_index(schema, "<", 1)
    type_mapping = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',"
        " 'OBJECT', 'object', 'ARRAY', 'array')"
    )
    return F.coalesce(F.try_element_at(type_mapping, spark_type), F.lit("number"))


def with_strict_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into a variant column that is null unless the input is exactly one strict JSON value.

    Spark's parser ignores trailing content after the first value. To detect this, the input is
    parsed as ``[input,checksum]``: the checksum is the second element only if the input was a
    single value with no trailing content.
    """
    allow_duplicate_keys(df.sparkSession)
    checksum = F.xxhash64(input_col)
    wrapped_json = F.concat(
        F.lit("["), input_col, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    checksum_matches = F.try_variant_get("_sealed", "$[1]", "bigint") == checksum
    return (
        df.withColumn("_sealed", F.try_parse_json(wrapped_json))
        .withColumn(
            output_col,
            evaluate_once(
                F.when(checksum_matches, get_variant_field("_sealed", "$[0]"))
            ),
        )
        .drop("_sealed")
    )

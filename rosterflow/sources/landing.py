"""Landing zone for raw API responses: text files with one document per line, partitioned by UTC date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.times import utc_date


def land_responses(responses: DataFrame, path: str) -> None:
    """Append each non-null response body as one line, replacing line breaks with spaces."""
    _to_landing_lines(responses).hint("rebalance", "landed_date").write.mode(
        "append"
    ).partitionBy("landed_date").text(path)


def land_new_responses(responses: DataFrame, path: str, checkpoint_dir: str) -> None:
    """Incrementally write a response stream to the landing zone with exactly-once semantics.

    Readers see only the files committed by this query, so it must be the directory's only writer.
    """
    writer = (
        _to_landing_lines(responses)
        .writeStream.partitionBy("landed_date")
        .trigger(availableNow=True)
    )
    writer.start(
        path, format="text", checkpointLocation=checkpoint_dir
    ).awaitTermination()


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read all landed lines, unparsed, into landed_date and body columns."""
    lines = spark.read.text(path)
    date_expr = "landed_date" if "landed_date" in lines.columns else "NULL"
    return lines.selectExpr(f"date({date_expr}) AS landed_date", "value AS body")


def _to_landing_lines(responses: DataFrame) -> DataFrame:
    line = F.expr(r"replace(replace(body, '\r', ' '), '\n', ' ')")
    # Readers strip a byte order mark (BOM) at the start of a file. Prefix a space to preserve it on any line.
    bom_safe_line = F.when(
        F.col("body").startswith("\ufeff"), F.concat(F.lit(" "), line)
    ).otherwise(line)
    return responses.where(F.isnotnull("body")).select(
        bom_safe_line.alias("line"), utc_date("requested_at").alias("landed_date")
    )

"""Data quality checks on ingested users. The table accepts any string, so nothing else validates them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import is_missing, normalize_key
from rosterflow.functions.times import parse_timestamp
from rosterflow.schemas import STORED_FIELDS

# Exactly one @, a non-empty local part, a dot in the domain, and no space, tab or line break.
_EMAIL_PATTERN = r"\A[^@ \t\r\n]+@[^@ \t\r\n.]*\.[^@ \t\r\n]*\z"


def profile_columns(users: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts, the length range and the mode of each profile field."""
    unpivoted = users.unpivot(
        [], list(STORED_FIELDS), "column_name", "value"
    ).withColumn("n", F.lit(1))
    # A zero-count placeholder row keeps each field in the report when the table is empty.
    placeholders = users.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(STORED_FIELDS))).alias("column_name"), F.lit(0).alias("n")
    )
    most_frequent = F.min(F.when(F.isnotnull("value"), F.struct(-F.col("n"), "value")))
    return (
        unpivoted.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, n, 0)) AS null_rows"),
            F.expr("sum(if(trim(value) = '', n, 0)) AS blank_rows"),
            F.count("value").alias("distinct_values"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.expr("max(if(value IS NULL, 0, n)) AS top_rows"),
        )
    )


def find_rule_violations(users: DataFrame) -> DataFrame:
    """Return one row per missing value, invalid email, invalid date or registration before birth."""
    rules = {
        "email": F.when(~F.col("email").rlike(_EMAIL_PATTERN), "bad_email"),
        "dob": F.when(F.isnull("born_at"), "bad_date"),
        "registered_date": F.when(F.isnull("registered_at"), "bad_date").when(
            F.expr("registered_at < born_at"), "before_birth"
        ),
    }

    def check_field(name: str) -> tuple[Column, Column, Column]:
        violated_rule = F.when(is_missing(name), "missing").otherwise(rules.get(name))
        return F.lit(name), violated_rule, F.col(name)

    field_checks = F.stack(
        F.lit(len(STORED_FIELDS)),
        *(column for name in STORED_FIELDS for column in check_field(name))
    )
    return (
        with_timestamps(users)
        .select("id", field_checks.alias("column_name", "rule", "bad_value"))
        .where(F.isnotnull("rule"))
    )


def with_timestamps(users: DataFrame) -> DataFrame:
    """Parse dob and registered_date into born_at and registered_at timestamps, null if invalid."""
    return users.withColumns(
        {
            "born_at": parse_timestamp("dob"),
            "registered_at": parse_timestamp("registered_date"),
        }
    )


def find_shared_usernames(users: DataFrame) -> DataFrame:
    """Return usernames stored with more than one email, ignoring case and surrounding spaces."""
    earliest_record = F.min(F.struct("written_at", "id"))
    return (
        users.where(~is_missing("username"))
        .withColumns(
            {
                "username_key": normalize_key("username"),
                "email_key": normalize_key("email"),
            }
        )
        .groupBy("username_key")
        .agg(
            F.count_distinct("email_key").alias("emails"),
            F.count("*").alias("users"),
            earliest_record["id"].alias("first_id"),
            F.max("written_at").alias("last_written_at"),
        )
        .where("emails > 1")
    )

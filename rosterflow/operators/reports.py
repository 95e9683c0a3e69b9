"""Reports on user demographics, addresses and registrations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.addresses import (
    CITY_SEPARATOR,
    NUMBER_SEPARATOR,
    STATE_SEPARATOR,
    extract_country,
    nullify_missing_part,
)
from rosterflow.functions.text import normalize_key
from rosterflow.functions.times import parse_timestamp, utc_date


def split_addresses(users: DataFrame) -> DataFrame:
    """Parse addresses into components. Street and city stay combined because they have no separator.

    Unless all three separators appear in order, ``parsed`` is false and every component is null.
    """

    def remove_suffix(text_col: str, suffix_col: str, separator: str) -> Column:
        return F.left(
            text_col, F.length(text_col) - F.length(suffix_col) - len(separator)
        )

    after_number = F.substr("address", F.length("number") + len(NUMBER_SEPARATOR) + 1)
    tokenized = (
        users.select(
            "id",
            "address",
            F.substring_index("address", NUMBER_SEPARATOR, 1).alias("number"),
        )
        .withColumn("rest", after_number)
        .withColumn("region", F.substring_index("rest", CITY_SEPARATOR, -1))
        .withColumn("country", F.substring_index("region", STATE_SEPARATOR, -1))
    )
    is_parsed = F.col("rest").contains(CITY_SEPARATOR) & F.col("region").contains(
        STATE_SEPARATOR
    )
    components = {
        "street_number": nullify_missing_part(F.col("number")),
        "street_city": remove_suffix("rest", "region", CITY_SEPARATOR),
        "state": nullify_missing_part(
            remove_suffix("region", "country", STATE_SEPARATOR)
        ),
        "country": nullify_missing_part(F.col("country")),
    }
    return tokenized.select(
        "id",
        F.coalesce(is_parsed, F.lit(False)).alias("parsed"),
        *(
            F.when(is_parsed, component).alias(name)
            for name, component in components.items()
        ),
    )


def users_by_country_gender(users: DataFrame) -> DataFrame:
    """Count rows and exact distinct usernames by country and gender, with subtotals and a grand total."""
    unknown = F.lit("unknown")
    demographics = users.select(
        F.coalesce(extract_country("address"), unknown).alias("country"),
        F.coalesce(normalize_key("gender"), unknown).alias("gender"),
        "username",
        F.lit(1).alias("n"),
    )
    # A cube over empty input has no grand total, so always add a zero-count placeholder row.
    placeholder = users.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(0).alias("n")
    )
    level = F.lit(["country_gender", "country", "gender", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        demographics.unionByName(placeholder, allowMissingColumns=True)
        .cube("country", "gender")
        .agg(
            level.alias("level"),
            F.sum("n").alias("users"),
            F.count_distinct("username").alias("usernames"),
        )
        .where("users > 0 OR level = 'total'")
        .fillna("all")
        .select("level", "country", "gender", "users", "usernames")
    )


def registrations_by_month(users: DataFrame) -> DataFrame:
    """Count new and cumulative accounts per month. Each username counts once, at its earliest registration."""
    monthly_counts = (
        users.where(F.col("username") != "")
        .groupBy("username")
        .agg(F.min(parse_timestamp("registered_date")).alias("registered_at"))
        .where(F.isnotnull("registered_at"))
        .groupBy(F.trunc(utc_date("registered_at"), "month").alias("month"))
        .count()
    )
    # Valid dates span two centuries, so this unpartitioned window has at most 2,400 rows.
    month_window = Window.orderBy("month")
    month_number = F.year("month") * 12 + F.month("month")
    months_to_next = F.coalesce(
        F.lead(month_number).over(month_window) - month_number, F.lit(1)
    )
    return (
        monthly_counts.withColumns(
            {
                "total_accounts": F.sum("count").over(month_window),
                "span": months_to_next,
            }
        )
        .withColumn("later", F.explode(F.expr("sequence(0, span - 1)")))
        .selectExpr(
            "add_months(month, later) AS month_start",
            "if(later = 0, count, 0) AS accounts",
            "total_accounts",
        )
    )

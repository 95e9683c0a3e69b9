"""Line deduplication by site-relative frequency.

Menus and footers appear on a large fraction of a site's pages, however small that site is in the
corpus. Lines are therefore counted per host, as 64-bit hashes, and compared with the host's page
count. Counts are partially aggregated before the shuffle, so large hosts do not become hot keys.

Regardless of page count, a host has at most ``1 / max_share`` times as many frequent lines as its
average page has lines. If a row count shows that the lists are small, texts are not shuffled;
otherwise they are matched to their host's list with a salted join. Only Spark built-ins are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.documents import WHITESPACE, restore_columns, stash_columns
from rosterflow.operators.skew import join_small
from rosterflow.scratch import materialize, self_cleaning


def remove_site_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    max_share: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove per-host boilerplate lines from each row's ``text`` and add ``n_removed_lines``.

    A line is boilerplate if it appears on strictly more than ``max_share`` of the host's pages and
    on at least ``min_pages`` pages, which protects small hosts. Lines are split on ``\\n`` and
    trimmed of whitespace for comparison. Blank lines are always kept.

    ``site_col`` names a column of URLs or plain site names. Rows without a site are grouped as one
    host. Every row counts as a page, even if it is duplicated, empty or has no id. Null texts stay
    null, and a text with every line removed becomes empty. Long texts are not truncated. Empty input
    returns no rows. Other columns are preserved unless their names collide with an output column.
    """
    site = F.col(site_col).cast("string")
    host = F.xxhash64(
        F.coalesce(F.lower(F.try_parse_url(site, F.lit("HOST"))), site, F.lit(""))
    )
    boilerplate = _find_boilerplate_lines(
        docs.select(host.alias("host"), _split_lines()), max_share, min_pages
    )
    hashes_by_host = boilerplate.groupBy("host").agg(
        F.sort_array(F.collect_list("line")).alias("boilerplate")
    )
    pages = docs.select(*stash_columns(docs.drop("text")), "text", host.alias("host"))
    content_lines = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(_line_hash(line), F.col("boilerplate")),
    )
    cleaned = (
        join_small(pages, hashes_by_host, ["host"], "left", collected_from=boilerplate)
        .select("*", _split_lines())
        .withColumn("kept", content_lines)
        .withColumn(
            "n_removed_lines",
            F.expr("coalesce(array_size(lines) - array_size(kept), 0L)"),
        )
        .withColumn("text", F.array_join("kept", "\n"))
    )
    return restore_columns(cleaned, "text", "n_removed_lines")


def _split_lines() -> Column:
    return F.split("text", "\n").alias("lines")


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    trimmed = F.btrim(line, F.lit(WHITESPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


@self_cleaning
def _find_boilerplate_lines(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Return the ``host`` and ``line`` hash of each line that is frequent enough to be boilerplate."""
    page_counts = materialize(pages.groupBy("host").agg(F.count("*").alias("total")))
    line_counts = materialize(
        pages.select(
            "host",
            F.explode(F.array_distinct(F.transform("lines", _line_hash))).alias("line"),
        )
        .groupBy("host", "line")
        .count()
        .where(F.isnotnull("line") & (F.col("count") >= min_pages))
    )
    line_stats = join_small(line_counts, page_counts, ["host"], "inner")
    return line_stats.where(F.col("count") / F.col("total") > max_share).select(
        "host", "line"
    )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, since a host with long pages can have a full page of frequent lines."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, exponent: Column) -> Column:
            next_index = index + F.pow(2, exponent).cast("int")
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        exponents = F.sequence(F.ceil(F.log2(F.array_size(sorted_array))), F.lit(0))
        return F.get(sorted_array, F.aggregate(exponents, F.lit(0), advance)) == target

    # Bind the value to a lambda argument so that it is evaluated once instead of once per step.
    return F.coalesce(F.exists(F.array(value), binary_search), F.lit(False))

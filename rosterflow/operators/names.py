"""Find users with the same date of birth and names within an edit distance of two.

The similarity join is exact, and avoids comparing all pairs of names for a date:

1. Two edits leave at least one of a name's three segments unchanged, so candidate pairs must
   share a segment (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
2. When too many names share a segment, as with a common first name and a placeholder date,
   they are joined instead on variants with up to two characters deleted (Bocek, Hunt and
   Stiller, "Fast similarity search in large dictionaries", 2007).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import ascii_lower
from rosterflow.operators.skew import join_salted, join_small, disable_broadcast
from rosterflow.scratch import materialize
from rosterflow.session import get_shuffle_partitions

_MAX_EDIT_DISTANCE = 2

# Where a name can contain a segment of another: (length difference, segment index, shift).
# At least one unchanged segment has no more edits than segments on each side of it.
_ALIGNMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(_MAX_EDIT_DISTANCE + 1)
    for segment in range(_MAX_EDIT_DISTANCE + 1)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= _MAX_EDIT_DISTANCE - segment
]
_SELF_ALIGNMENTS = [(0, segment, 0) for segment in range(_MAX_EDIT_DISTANCE + 1)]


def find_similar_names(users: DataFrame) -> DataFrame:
    """Return name pairs with the same dob and an edit distance of 1 or 2, with each name's row count."""
    names = materialize(
        _names_with_shared_dob(users).withColumn("letters", _character_bitmask())
    )
    indexed = names.withColumn("bucket", _segment_buckets(_SELF_ALIGNMENTS))
    probes = names.withColumn("bucket", _segment_buckets(_ALIGNMENTS))
    # A name of length n has about n*n/2 deletion variants, so they only pay off in buckets that large.
    hot_buckets = materialize(
        indexed.groupBy("bucket")
        .agg((F.count("*") > F.max(F.length("name")) ** 2).alias("crowded"))
        .where("crowded")
    )
    probes = join_small(probes, hot_buckets, ["bucket"], "left")
    segment_pairs = join_salted(
        _select_join_side(probes.where(F.isnull("crowded")), "x"),
        disable_broadcast(
            _select_join_side(
                join_small(indexed, hot_buckets, ["bucket"], "left_anti"), "y"
            )
        ),
        ["bucket"],
        "inner",
    )
    variants = _deletion_buckets(probes.where("crowded").select(names.columns))
    variant_pairs = _select_join_side(variants, "x").join(
        disable_broadcast(_select_join_side(variants, "y")), "bucket"
    )
    # An edit removes at most one character, so the bitmasks prune most pairs before Levenshtein runs.
    # Every pair appears with its longer name (or greater, on a tie) as x, so skip the reverse order.
    is_candidate = F.expr(f"""bit_count(x.letters & ~y.letters) <= {_MAX_EDIT_DISTANCE}
        AND bit_count(y.letters & ~x.letters) <= {_MAX_EDIT_DISTANCE}
        AND x.dob = y.dob AND (length(x.name), x.name) > (length(y.name), y.name)""")
    return (
        segment_pairs.unionByName(variant_pairs)
        .withColumn(
            "distance",
            F.when(is_candidate, F.levenshtein("x.name", "y.name", _MAX_EDIT_DISTANCE)),
        )
        .where("distance > 0")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "distance")
        .selectExpr(
            "a.dob",
            "a.name AS name_a",
            "b.name AS name_b",
            "distance",
            "a.users AS users_a",
            "b.users AS users_b",
        )
        .distinct()
    )


def _names_with_shared_dob(users: DataFrame) -> DataFrame:
    """Count rows per dob and name, excluding the many dates that have only one distinct name."""
    names = (
        users.where("first_name != '' AND last_name != '' AND dob != ''")
        .groupBy(
            "dob",
            ascii_lower(F.concat_ws(" ", "first_name", "last_name")).alias("name"),
        )
        .agg(F.count("*").alias("users"))
    )
    dob_stats = names.groupBy("dob").agg(
        F.min("name").alias("name"), F.expr("sum(users) = max(users) AS alone")
    )
    return names.join(dob_stats.where("alone"), ["dob", "name"], "left_anti")


def _character_bitmask() -> Column:
    """Hash the characters of a name into a 64-bit mask."""
    return F.expr(
        "aggregate(split(name, ''), 0L, (bits, c) -> bits | shiftleft(1L, ascii(c) % 64))"
    )


def _segment_buckets(alignments: list[tuple[int, int, int]]) -> Column:
    """Generate a bucket per alignment by hashing the dob, other name's length, segment index and text."""
    buckets = []
    for length_diff, segment, shift in alignments:
        length = f"(length(name) - {length_diff})"
        start, end = (
            f"int({length} * {boundary} div 3)" for boundary in (segment, segment + 1)
        )
        text = f"substring(name, {start} + {shift + 1}, {end} - {start})"
        buckets.append(f"xxhash64(dob, {length}, {segment}, {text})")
    return F.explode(F.expr(f"array({', '.join(buckets)})"))


def _deletion_buckets(names: DataFrame) -> DataFrame:
    """Generate a bucket for each distinct variant of a name with up to two characters deleted."""
    return (
        names.repartition(get_shuffle_partitions(names.sparkSession), "dob", "name")
        .distinct()
        .withColumn("first", F.expr("explode(sequence(1, length(name) + 1))"))
        .withColumn("shorter", F.expr("overlay(name, '', first, 1)"))
        .withColumn("second", F.expr("explode(sequence(first, length(shorter) + 1))"))
        .selectExpr(
            *names.columns, "xxhash64(dob, overlay(shorter, '', second, 1)) AS bucket"
        )
        .repartition("bucket")
        .distinct()
    )


def _select_join_side(df: DataFrame, alias: str) -> DataFrame:
    return df.select("bucket", F.struct("dob", "name", "users", "letters").alias(alias))

"""Identity resolution for stored users. Every message gets a new id, so one person can have many."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import extract_digits, is_missing, normalize_key
from rosterflow.operators.components import connected_components
from rosterflow.operators.skew import join_salted
from rosterflow.schemas import STORED_FIELDS
from rosterflow.scratch import materialize

_MIN_PHONE_DIGITS = 7


def resolve_identities(users: DataFrame) -> DataFrame:
    """Map each id to its identity: the group of rows transitively linked by shared emails and phones.

    Rows are never linked pairwise. Each row is assigned to one node: the smallest email seen with its
    phone, falling back to its phone, its email or its own id. An edge is created only when a row's email
    differs from its node, so a contact shared by millions of rows adds almost no edges.
    """
    contacts = materialize(
        users.withColumn("phone", extract_digits("phone")).select(
            "id",
            F.when(F.col("email").contains("@"), normalize_key("email")).alias("email"),
            F.when(F.length("phone") >= _MIN_PHONE_DIGITS, F.col("phone")).alias(
                "phone"
            ),
        )
    )
    with_phone = contacts.where(F.isnotnull("phone"))
    phone_nodes = with_phone.groupBy("phone").agg(
        F.coalesce(F.min("email"), "phone").alias("node")
    )
    # No email or phone starts with a space, so the prefix keeps id-based nodes from colliding with them.
    fallback_node = F.coalesce("email", F.concat(F.lit(" "), "id"))
    user_nodes = materialize(
        join_salted(with_phone, phone_nodes, ["phone"], "inner")
        .unionByName(
            contacts.where(F.isnull("phone")).withColumn("node", fallback_node)
        )
        .select("id", "node", F.nullif("email", "node").alias("other"))
    )
    components = connected_components(user_nodes.selectExpr("node AS a", "other AS b"))
    members = materialize(
        join_salted(user_nodes.drop("other"), components, ["node"], "left").select(
            "id", F.coalesce("component", "node").alias("node")
        )
    )
    identities = members.groupBy("node").agg(
        F.min("id").alias("identity_id"), F.count("*").alias("identity_size")
    )
    return join_salted(members, identities, ["node"], "inner").drop("node")


def consolidate_profiles(users: DataFrame, identities: DataFrame) -> DataFrame:
    """Build one profile per identity, using the latest non-missing value of each field."""

    def get_latest_value(field: str) -> Column:
        candidate = F.when(~is_missing(field), F.struct("age", "id", field))
        return F.min(candidate)[field].alias(field)

    return (
        users.join(identities.select("id", "identity_id"), "id")
        .withColumn("age", -F.unix_micros("written_at"))
        .groupBy("identity_id")
        .agg(
            F.count("*").alias("users"),
            F.max("written_at").alias("last_written_at"),
            *map(get_latest_value, STORED_FIELDS),
        )
    )

"""Generation and validation of UUID primary keys for the users table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.schemas import POSITION

_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


def is_uuid(column: str) -> Column:
    """Check whether the entire value matches the 8-4-4-4-12 hex UUID format. Never returns null."""
    return F.coalesce(F.col(column).rlike(_UUID_PATTERN), F.lit(False))


def random_id() -> Column:
    """Generate a random UUID for each row."""
    return F.expr("uuid()")


def position_id(label: str | None = None) -> Column:
    """Derive a version 8 UUID from the SHA-256 hash of a message's topic position.

    Ids are deterministic, so a replayed message overwrites its own row.
    ``label`` namespaces the ids, which is needed when a recreated topic reuses old offsets.
    """
    parts = POSITION if label is None else (F.lit(label), *POSITION)
    uuid_col = F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 32)
    # Working right to left, insert the four hyphens and set the variant and version digits to 8.
    for pos, replacement, replace_len in (
        (21, "-", 0),
        (17, "-8", 1),
        (13, "-8", 1),
        (9, "-", 0),
    ):
        uuid_col = F.overlay(uuid_col, F.lit(replacement), pos, replace_len)
    return uuid_col

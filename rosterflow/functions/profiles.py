"""Column expressions over all eleven profile fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.schemas import PROFILE_FIELDS


def is_blank_profile() -> Column:
    """Check whether all profile fields are null, as happens when a message cannot be parsed."""
    return F.isnull(F.coalesce(*PROFILE_FIELDS))


def profile_digest() -> Column:
    """Hash a profile into a 32-byte join key to avoid shuffling its full text.

    Prefixing the field lengths distinguishes null from empty and makes field boundaries unambiguous.
    """
    lengths = (
        F.expr(f"string(coalesce(octet_length({name}), -1))") for name in PROFILE_FIELDS
    )
    return F.unhex(F.sha2(F.concat_ws("|", *lengths, *PROFILE_FIELDS), 256))

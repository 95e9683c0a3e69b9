"""Locale-independent string functions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_missing(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return F.isnull(text) | (F.trim(text) == "")


def normalize_key(text: Column | str) -> Column:
    """Trim and ASCII-lowercase an email or username for matching. Null or blank input returns null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", ascii_lower(trimmed))


def extract_digits(text: Column | str) -> Column:
    """Strip all characters except 0-9. Used to normalize phone numbers for matching."""
    return F.regexp_replace(text, "[^0-9]+", "")


def format_mask(text: Column | str) -> Column:
    """Return a string's format mask, mapping 0-9 to 9, a-z to a and A-Z to A."""
    return F.translate(
        text,
        string.digits + string.ascii_lowercase + string.ascii_uppercase,
        "9" * 10 + "a" * 26 + "A" * 26,
    )


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the sorted, comma-separated names of the matching SQL conditions, or an empty string if none match."""
    names = (f"if({conditions[name]}, '{name}', NULL)" for name in sorted(conditions))
    return F.expr(f"concat_ws(',', {', '.join(names)})")

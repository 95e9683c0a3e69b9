"""Formatting and parsing of a profile's single-line address."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The address format is "number  street city,  state, country". Stored rows are compared as strings,
# so the irregular spacing and the null placeholder must not change.
NUMBER_SEPARATOR = "  "
STREET_SEPARATOR = " "
CITY_SEPARATOR = ",  "
STATE_SEPARATOR = ", "
NULL_PLACEHOLDER = "None"


def format_address(
    number: Column, street: Column, city: Column, state: Column, country: Column
) -> Column:
    """Concatenate the five address parts. The result is never null."""

    def fill_null(part: Column) -> Column:
        return F.coalesce(part, F.lit(NULL_PLACEHOLDER))

    return F.concat(
        fill_null(number),
        F.lit(NUMBER_SEPARATOR),
        fill_null(street),
        F.lit(STREET_SEPARATOR),
        fill_null(city),
        F.lit(CITY_SEPARATOR),
        fill_null(state),
        F.lit(STATE_SEPARATOR),
        fill_null(country),
    )


def nullify_missing_part(part: Column) -> Column:
    """Return the address part, or null if it is empty or the null placeholder."""
    return F.when(~part.isin("", NULL_PLACEHOLDER), part)


def extract_country(column: str) -> Column:
    """Extract the country as the text after the last ", ". This also works for free-form addresses."""
    address = F.col(column)
    last_part = F.substring_index(address, STATE_SEPARATOR, -1)
    return F.when(address.contains(STATE_SEPARATOR), nullify_missing_part(last_part))

"""UTC date and timestamp functions, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# The API's timestamp format, e.g. 2001-02-03T04:05:06.007Z, limited to the years 1900 to 2099.
_API_DATE_PATTERN = r"\A(19|20)\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``length`` that contains the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(to_micros(length))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def parse_timestamp(column: str) -> Column:
    """Parse an API timestamp string, returning null for other formats and invalid dates."""
    text = F.col(column)
    return F.when(text.rlike(_API_DATE_PATTERN), text.try_cast(TimestampType()))

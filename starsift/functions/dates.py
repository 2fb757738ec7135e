"""Date and timestamp expressions. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

from starsift.functions.expressions import ColumnOrName, column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d"


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    text = column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text).try_cast("date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with an optional ``Z`` or offset (default UTC), returning null if invalid."""
    text = column(text)
    with_zone = when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"), text)
    return with_zone.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp_ltz")

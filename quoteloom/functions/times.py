"""Date and time expressions. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}"
_ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH))


def from_utc_ntz(utc_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to a timestamp."""
    return F.timestamp_seconds((utc_ntz - F.expr(_EPOCH)).cast("decimal(18,6)"))


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-mm-dd`` with an optional time and offset. Return null for any other format."""
    is_naive = text.rlike(rf"^{_DATE_PATTERN}({_TIME_PATTERN})?\z")
    has_offset = text.rlike(rf"^{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z")
    return F.when(is_naive, text.try_cast("timestamp_ntz")).when(
        has_offset, to_utc_ntz(text.try_cast("timestamp"))
    )


def month_number(date: Column | str) -> Column:
    """Return the month as a ``yyyymm`` integer, the key used for monthly partitions."""
    return F.year(date) * 100 + F.month(date)


def format_date(column: str, pattern: str) -> Column:
    """Format the date part of a date or ``timestamp_ntz`` column."""
    return F.date_format(F.col(column).cast("date"), pattern)

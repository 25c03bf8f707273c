"""Date and time expressions for UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    hour,
    lit,
    minute,
    sequence,
    timestamp_add,
    translate,
    trunc,
    unix_date,
    unix_micros,
    when,
)

_ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return col(timestamp_col).cast("date")


def week_of(timestamp_col: str) -> Column:
    """Truncate a timestamp or date to the start of its week (Monday)."""
    return trunc(day_of(timestamp_col), "week")


def epoch_hours(timestamp_col: str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return unix_date(day_of(timestamp_col)).cast("long") * 24 + hour(timestamp_col)


def epoch_minutes(timestamp_col: str) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return epoch_hours(timestamp_col) * 60 + minute(timestamp_col)


def days_since(timestamp_col: str, as_of: Column) -> Column:
    """Count calendar days from a timestamp to `as_of`; 23:59 the previous day counts as one."""
    return datediff(as_of, day_of(timestamp_col)).cast("long")


def date_range(start_col: str, next_start: Column) -> Column:
    """Return the dates in [`start_col`, `next_start`), or just the start if the end is null."""
    return sequence(start_col, coalesce(date_sub(next_start, 1), start_col))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an offset into UTC. Return null for any other format."""
    micros = unix_micros(when(text.rlike(_ISO_TIME), text).try_cast("timestamp_ltz"))
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))


def format_compact_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as a digits-only identifier that is safe in directory names."""
    return translate(col(timestamp_col).cast("string"), "-:. ", "")

"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``unix_timestamp`` convert these values through the session time zone, which shifts any that fall
in a daylight-saving gap. These functions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a ``datetime``, or a ``date`` at midnight, to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def add_hours(time: Column, hours: Column) -> Column:
    """Add an integer number of hours to ``time``."""
    return time + hours.cast("interval hour")


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return add_hours(time.cast("date").cast("timestamp_ntz"), F.hour(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (end - start).cast("bigint")

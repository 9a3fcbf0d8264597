"""Strict parsers for string columns: malformed values become null and never fail the job.

Spark's casts alone are too permissive. They accept surrounding whitespace, ``+1``, ``1e3``, ``NaN`` and partial
timestamps, so each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_id(text: Column) -> Column:
    """Parse a digits-only string as a bigint, returning null on overflow."""
    return F.when(is_full_match(text, r"\d+"), text.try_cast("bigint"))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign as ``sql_type``, returning null on overflow."""
    return F.when(is_full_match(text, r"-?\d+"), text.try_cast(sql_type))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and an optional fractional part as a double."""
    return F.when(is_full_match(text, r"-?\d+(\.\d+)?"), text.try_cast("double"))


def parse_utc_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string, with an optional `` UTC`` suffix, as ``timestamp_ntz``."""
    well_formed = is_full_match(text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( UTC)?")
    return F.when(well_formed, F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def leading_year(text: Column) -> Column:
    """Extract the leading four-digit year, so ``1999``, ``1999-05`` and ``1999-05-01`` all return 1999."""
    return F.when(text.rlike(r"\A\d{4}"), F.substring(text, 1, 4).try_cast("int"))

"""Event column definitions, filters and derived columns shared by the shop jobs."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.functions.times import timestamp_ntz_literal

# Event columns, in export order.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

DATE_PARTITION_COLUMNS = ("event_date",)


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date`` if it is missing. An existing column is kept to preserve partition pruning."""
    if "event_date" in events.columns:
        return events
    return events.withColumn("event_date", F.col("event_time").cast("date"))


def before(events: DataFrame, end: datetime) -> DataFrame:
    """Filter to events earlier than ``end``.

    Spark cannot infer that ``event_date`` is derived from ``event_time``, so both are filtered: the date predicate
    prunes partitions and the timestamp predicate skips row groups.
    """
    if "event_date" in events.columns:
        events = events.filter(
            F.col("event_date") <= (end - timedelta.resolution).date()
        )
    return events.filter(F.col("event_time") < timestamp_ntz_literal(end))


def during(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to events in ``[start, end)``, with the same pruning as :func:`before`."""
    if "event_date" in events.columns:
        events = events.filter(F.col("event_date") >= start.date())
    return before(
        events.filter(F.col("event_time") >= timestamp_ntz_literal(start)), end
    )


def on_day(events: DataFrame, day: date) -> DataFrame:
    """Filter to events on ``day``."""
    start = datetime.combine(day, time.min)
    return during(events, start, start + timedelta(days=1))


def on_dates(events: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter to events on ``dates``. Without an ``event_date`` column, a time range filter still skips row groups."""
    if dates and "event_date" not in events.columns:
        first_day, last_day = (
            datetime.combine(day, time.min) for day in (min(dates), max(dates))
        )
        events = during(events, first_day, last_day + timedelta(days=1))
    return with_event_date(events).filter(F.col("event_date").isin(*dates))


def category_level(depth: int) -> Column:
    """Extract level ``depth`` (1-based) of the dotted ``category_code``: empty if absent, null if the code is null."""
    padded = F.concat("category_code", F.lit("." * (depth - 1)))
    return F.substring_index(F.substring_index(padded, ".", depth), ".", -1).alias(
        f"cat_{depth}"
    )


def with_category_levels(events: DataFrame, depth: int = 3) -> DataFrame:
    """Add the category level columns ``cat_1`` through ``cat_<depth>``."""
    return events.select("*", *map(category_level, range(1, depth + 1)))


def has_brand() -> Column:
    """Return whether the brand is known. The export encodes some missing brands as the string ``null``."""
    return F.col("brand") != "null"


def is_purchase() -> Column:
    """Return whether the event is a purchase."""
    return F.col("event_type") == "purchase"


def revenue() -> Column:
    """Return an aggregate expression that sums purchase prices, defaulting to 0 if there are none."""
    return F.coalesce(F.sum(F.when(is_purchase(), F.col("price"))), F.lit(0.0)).alias(
        "revenue"
    )

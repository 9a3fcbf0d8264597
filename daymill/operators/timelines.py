"""Split each key's events into sessions or validity periods.

A plain window per key would sort all events of a hot key in one task. Both operators instead process short time
buckets in parallel, then merge the results using one or two boundary rows per bucket.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daymill.functions.times import timestamp_ntz_literal, seconds_between


def _running_count(condition: Column, window: WindowSpec) -> Column:
    return F.sum(condition.cast("int")).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def sessionize(
    events: DataFrame, by: Sequence[str], time_column: str, max_gap: timedelta
) -> DataFrame:
    """Group each key's events into sessions in which consecutive events are at most ``max_gap`` apart.

    Returns one row per session with the keys, ``stretch_no`` (the session number, from 1), ``started_at``,
    ``ended_at`` and ``event_count``. Timestamps must not be null, and ``max_gap`` must be at least one second.
    """
    if max_gap < timedelta(seconds=1):
        raise ValueError(f"The pause must be a second or more, not {max_gap}")
    # A bucket no longer than max_gap cannot contain a session boundary, so its events can be pre-aggregated.
    bucket = F.floor(
        seconds_between(timestamp_ntz_literal(date.min), F.col(time_column))
        / int(max_gap.total_seconds())
    )
    buckets = events.groupBy(*by, bucket.alias("_slot")).agg(
        F.min(time_column).alias("started_at"),
        F.max(time_column).alias("ended_at"),
        F.count("*").alias("event_count"),
    )
    window = Window.partitionBy(*by).orderBy("started_at")
    gap = F.col("started_at") - F.lag("ended_at").over(window)
    return (
        buckets.withColumn(
            "stretch_no",
            _running_count(F.coalesce(gap > F.lit(max_gap), F.lit(True)), window),
        )
        .groupBy(*by, "stretch_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
        )
    )


def _build_periods(df: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Build validity periods for each ``by`` group. Expects one row per group and ``valid_from``."""
    window = Window.partitionBy(*by).orderBy("valid_from")
    return (
        df.withColumn("previous", F.lag(value_column).over(window))
        .filter(~F.col(value_column).eqNullSafe(F.col("previous")))
        .select(
            *by,
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            value_column,
            "previous",
        )
    )


def _build_periods_single_sort(
    df: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Build periods in one shuffle: the same sort orders the timestamps and finds the maximum value for each."""
    timestamp = F.col("valid_from")
    window = Window.partitionBy(*by).orderBy("valid_from", value_column)
    is_first_at_time = ~timestamp.eqNullSafe(F.lag(timestamp).over(window))
    is_max_at_time = ~timestamp.eqNullSafe(F.lead(timestamp).over(window))
    # Drop unchanged rows early so that the next window buffers little more than the value changes.
    is_unchanged = is_first_at_time & F.col(value_column).eqNullSafe(
        F.lag(value_column).over(window)
    )
    return _build_periods(
        df.withColumn("_kept", is_max_at_time & ~is_unchanged).filter("_kept"),
        by,
        value_column,
    )


def _build_periods_by_day(
    df: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Build periods per day and merge them. Takes three shuffles, but sorts a key's distinct timestamps day by day."""
    max_df = df.groupBy(*by, "valid_from").agg(F.max(value_column).alias(value_column))
    daily = _build_periods(
        max_df.withColumn("_day", F.col("valid_from").cast("date")),
        [*by, "_day"],
        value_column,
    ).drop("_day")
    # Only the first and last periods of a day can cross a day boundary.
    is_boundary = F.col("previous").isNull() | F.col("valid_to").isNull()
    window = Window.partitionBy(*by).orderBy("valid_from")
    merged = (
        daily.filter(is_boundary)
        .withColumns(
            {
                "previous": F.coalesce("previous", F.lag(value_column).over(window)),
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn(
            "_period",
            _running_count(~F.col(value_column).eqNullSafe(F.col("previous")), window),
        )
        .groupBy(*by, "_period", value_column)
        .agg(
            F.min_by("previous", "valid_from").alias("previous"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min("valid_from").alias("valid_from"),
        )
        .drop("_period")
    )
    return daily.filter(~is_boundary).unionByName(merged)


def constant_periods(
    df: DataFrame,
    by: Sequence[str],
    time_column: str,
    value_column: str,
    hot_key_filter: Column | None = None,
) -> DataFrame:
    """Return one row per period in which a key's value is constant. On timestamp ties, the maximum value is used.

    The output has the keys, ``valid_from``, ``valid_to`` (null for the last period), the value and ``previous``
    (the preceding period's value). Timestamps and values must not be null.

    ``hot_key_filter`` is a predicate on the keys that selects those too large for one task; by default, all keys
    are treated as hot. Only hot keys are split by day, which shuffles far more. The filter never affects the result.
    """
    is_hot = F.lit(True) if hot_key_filter is None else hot_key_filter.eqNullSafe(True)
    readings = df.select(*by, F.col(time_column).alias("valid_from"), value_column)
    non_hot_periods = _build_periods_single_sort(
        readings.filter(~is_hot), by, value_column
    )
    return non_hot_periods.unionByName(
        _build_periods_by_day(readings.filter(is_hot), by, value_column)
    )

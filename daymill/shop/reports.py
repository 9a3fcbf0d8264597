"""Reports on categories, prices, brands and hourly activity.

Except for purchase reports, all event types are included by default. Pass ``event_type`` to filter to one type.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymill.frames import hour_series
from daymill.functions.arrays import longest_run
from daymill.functions.times import hour_start
from daymill.operators.ranking import top_n, top_n_per_group
from daymill.operators.salting import has_hot_key
from daymill.operators.timelines import constant_periods
from daymill.shop.events import (
    category_level,
    during,
    has_brand,
    is_purchase,
    on_day,
    revenue,
    with_category_levels,
    with_event_date,
)

# Multiplier for the scaled count columns, so that counts and price totals can share a chart axis.
GRAPH_SCALE = 100


def _filter_by_event_type(events: DataFrame, event_type: str | None) -> DataFrame:
    return (
        events
        if event_type is None
        else events.filter(F.col("event_type") == event_type)
    )


def _purchase_totals() -> list[Column]:
    return [
        F.count("*").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        revenue(),
    ]


def top_categories(events: DataFrame, event_type: str | None = None) -> DataFrame:
    """Count events per category code, including null, sorted by count descending."""
    counts = (
        _filter_by_event_type(events, event_type)
        .groupBy("category_code")
        .agg(F.count("*").alias("view_count"))
    )
    return counts.orderBy(F.desc("view_count"), "category_code")


def price_histogram(
    events: DataFrame, day: date, scale: int = -1, event_type: str | None = None
) -> DataFrame:
    """Count distinct products on ``day`` by price rounded to ``scale`` decimal places (default: nearest ten)."""
    return (
        on_day(_filter_by_event_type(events, event_type), day)
        .groupBy(F.round("price", scale).alias("bin"))
        .agg(F.count_distinct("product_id").alias("cnt"))
        .orderBy("bin")
    )


def brand_vs_rest(
    events: DataFrame,
    brand: str,
    start: datetime,
    end: datetime,
    event_type: str | None = None,
) -> DataFrame:
    """Count events for ``brand`` versus all others, including unknown. ``is_<brand>`` is ``true`` or ``false``."""
    return (
        during(_filter_by_event_type(events, event_type), start, end)
        .groupBy(F.col("brand").eqNullSafe(brand).alias("matches"))
        .count()
        .orderBy(F.desc("matches"))
        .select(F.col("matches").cast("string").alias(f"is_{brand}"), "count")
    )


def _hourly_totals(events: DataFrame) -> DataFrame:
    return events.groupBy(hour_start(F.col("event_time")).alias("hour_id")).agg(
        F.count("*").alias("hourly_count"), F.sum("price").alias("hourly_sum")
    )


def hourly_sales(
    events: DataFrame, start: datetime, end: datetime, event_type: str | None = None
) -> DataFrame:
    """Return the event count and price total for each hour with events, in chronological order."""
    totals = _hourly_totals(
        during(_filter_by_event_type(events, event_type), start, end)
    )
    return totals.withColumn(
        "hourly_count_graph", F.col("hourly_count") * GRAPH_SCALE
    ).orderBy("hour_id")


def hour_of_day_profile(
    events: DataFrame, start: datetime, end: datetime, event_type: str | None = None
) -> DataFrame:
    """Average the hourly event counts and price totals by hour of day, excluding hours without events."""
    return (
        _hourly_totals(during(_filter_by_event_type(events, event_type), start, end))
        .groupBy(F.hour("hour_id").alias("hour_daily"))
        .agg(
            F.avg("hourly_count").alias("avg_count_daily"),
            F.avg("hourly_sum").alias("avg_sum_t_daily"),
        )
        .withColumn("avg_count_daily_graph", F.col("avg_count_daily") * GRAPH_SCALE)
        .orderBy("hour_daily")
    )


def gapless_hourly_purchases(
    events: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return hourly purchases, buyers and revenue from ``start`` to ``end``, zero-filling missing hours."""
    sales = (
        during(events.filter(is_purchase()), start, end)
        .groupBy(hour_start(F.col("event_time")).alias("hour_id"))
        .agg(*_purchase_totals())
    )
    hour_spine = hour_series(events.sparkSession, start, end, "hour_id")
    # Safe to broadcast: the aggregate has at most one row per hour in the period.
    return (
        hour_spine.join(F.broadcast(sales), "hour_id", "left")
        .fillna(0)
        .orderBy("hour_id")
    )


def top_brands_per_category(
    events: DataFrame, n: int = 3, event_type: str | None = None
) -> DataFrame:
    """Return the top ``n`` brands by event count in each second-level category.

    Categories with the same name under different parents are ranked together.
    """
    brand_counts = (
        _filter_by_event_type(events, event_type)
        .filter(has_brand())
        .groupBy(category_level(1), category_level(2), "brand")
        .agg(F.count("*").alias("views"))
    )
    return top_n_per_group(
        brand_counts, ["cat_2"], [F.desc("views"), "brand", "cat_1"], n
    ).orderBy("cat_2", "rank")


def top_products(events: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most purchased products with buyer counts and revenue, breaking ties by lowest ID."""
    sales = (
        events.filter(is_purchase() & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*_purchase_totals())
    )
    return top_n(sales, [F.desc("purchases"), "product_id"], n).select(
        "rank", *sales.columns
    )


def category_tree_totals(events: DataFrame, depth: int = 3) -> DataFrame:
    """Roll up event counts, distinct customers and revenue over the category hierarchy; depth 0 is the grand total.

    Events are pre-aggregated by leaf category and user, so the rollup expands only those rows for each level.
    """
    level_columns = [f"cat_{level}" for level in range(1, depth + 1)]
    leaf_totals = events.groupBy("category_code", "user_id").agg(
        F.count("*").alias("event_count"), revenue()
    )
    return (
        with_category_levels(leaf_totals, depth)
        .rollup(*level_columns)
        .agg(
            (depth - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("event_count").alias("event_count"),
            F.count_distinct("user_id").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
        .select("depth", *level_columns, "event_count", "customers", "revenue")
    )


def running_brand_revenue(events: DataFrame) -> DataFrame:
    """Return revenue per brand and purchase date, with the previous purchase date's revenue and a running total."""
    daily_sales = (
        with_event_date(events)
        .filter(is_purchase() & has_brand() & F.col("event_date").isNotNull())
        .groupBy("brand", "event_date")
        .agg(F.count("*").alias("purchases"), revenue())
    )
    window = Window.partitionBy("brand").orderBy("event_date")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_sales.withColumns(
        {
            "previous_revenue": F.lag("revenue").over(window),
            "running_revenue": F.sum("revenue").over(running_window),
        }
    )


def brand_chart_streaks(events: DataFrame, n: int = 3) -> DataFrame:
    """Return each brand's total days and longest streak in its category's daily top ``n`` by event count."""
    daily_counts = (
        with_event_date(events)
        .filter(
            has_brand()
            & F.col("event_date").isNotNull()
            & F.col("category_id").isNotNull()
        )
        .groupBy("category_id", "event_date", "brand")
        .count()
    )
    return (
        top_n_per_group(
            daily_counts, ["category_id", "event_date"], [F.desc("count"), "brand"], n
        )
        .groupBy("category_id", "brand")
        .agg(
            F.count("*").alias("chart_days"),
            F.count_if(F.col("rank") == 1).alias("days_first"),
            # The collected list has at most one entry per calendar day.
            longest_run(F.collect_list(F.unix_date("event_date")))
            .cast("bigint")
            .alias("longest_streak"),
        )
    )


def price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, keeping the highest price when timestamps tie."""
    price_events = events.filter(
        F.col("product_id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("price").isNotNull()
    )
    # A non-hot product is sorted in addition to a task's normal load, so the threshold is a fraction of that load.
    is_hot = has_hot_key(events, "product_id", part_of_task=0.25)
    periods = constant_periods(
        price_events, ["product_id"], "event_time", "price", is_hot
    )
    return periods.withColumnRenamed("previous", "previous_price")

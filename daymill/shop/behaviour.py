"""User behaviour analytics: sessions, visits, activity streaks, purchase funnels and product co-occurrence.

Bot traffic is not filtered out, so these jobs avoid collecting all events of a user or session in a single task.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.operators.joins import skew_safe_join
from daymill.operators.partners import top_partners
from daymill.operators.runs import consecutive_runs
from daymill.operators.salting import has_hot_key
from daymill.operators.timelines import sessionize
from daymill.shop.events import is_purchase, revenue, with_event_date
from daymill.workspace import checkpoint

VISIT_GAP_SECONDS = 1_800


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, revenue, and event, user, product and purchase counts.

    Users and products are partially aggregated into sets per session, so one small shuffle is enough. A hot
    session's sets could exceed task memory, so it uses ``count_distinct``, which spreads the values across tasks.
    """

    def collect_set_size(column: str) -> Column:
        return F.size(F.collect_set(column)).cast("bigint")

    def aggregate_sessions(
        df: DataFrame, count_distinct: Callable[[str], Column]
    ) -> DataFrame:
        return df.groupBy("user_session").agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("event_count"),
            count_distinct("user_id").alias("users"),
            count_distinct("product_id").alias("products"),
            F.count_if(is_purchase()).alias("purchases"),
            revenue(),
        )

    valid_events = events.filter(F.col("user_session").isNotNull())
    is_hot_key = has_hot_key(events, "user_session")
    return aggregate_sessions(
        valid_events.filter(~is_hot_key), collect_set_size
    ).unionByName(aggregate_sessions(valid_events.filter(is_hot_key), F.count_distinct))


def user_visits(events: DataFrame, pause_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's events into visits numbered from 1, splitting on gaps longer than ``pause_seconds``."""
    valid_events = events.filter(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    visits = sessionize(
        valid_events, ["user_id"], "event_time", timedelta(seconds=pause_seconds)
    )
    return visits.withColumnRenamed("stretch_no", "visit_no")


def activity_streaks(events: DataFrame) -> DataFrame:
    """Return each user's active day count, streak count and longest daily streak (the earliest on ties)."""
    streaks = consecutive_runs(
        with_event_date(events).filter(F.col("user_id").isNotNull()),
        ["user_id"],
        "event_date",
    )
    return streaks.groupBy("user_id").agg(
        F.sum("length").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("length").alias("longest_streak"),
        F.min_by("first", F.struct(-F.col("length"), "first")).alias("streak_start"),
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count journeys at each funnel step (view, cart, purchase) and compute the conversion rate per category.

    A journey is one product in one session. It converts if a cart event falls between its first view and last
    purchase. The first and last cart events almost always determine this, so four timestamps per journey are
    shuffled. Intermediate cart events are looked up only for journeys with carts both before and after that window.
    """

    def event_time_for(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("event_time"))

    funnel_events = events.filter(
        F.col("event_type").isin("view", "cart", "purchase")
        & F.col("event_time").isNotNull()
        & F.col("user_session").isNotNull()
        & F.col("product_id").isNotNull()
    ).withColumn("journey", F.struct("user_session", "product_id", "category_id"))
    journeys = funnel_events.groupBy("journey").agg(
        F.min(event_time_for("view")).alias("first_view"),
        F.min(event_time_for("cart")).alias("first_cart"),
        F.max(event_time_for("cart")).alias("last_cart"),
        F.max(event_time_for("purchase")).alias("last_purchase"),
    )
    first_view, first_cart, last_cart, last_purchase = map(F.col, journeys.columns[1:])
    category = F.col("journey.category_id").alias("category_id")
    join_key = F.xxhash64("journey").alias("key")

    def in_conversion_window(cart_time: Column) -> Column:
        return cart_time.between(first_view, last_purchase)

    needs_cart_lookup = (
        (first_cart < first_view)
        & (first_view <= last_purchase)
        & (last_purchase < last_cart)
    )
    funnel_counts = checkpoint(
        journeys.filter(first_view.isNotNull())
        .groupBy(
            category,
            F.when(
                needs_cart_lookup, F.struct("journey", first_view, last_purchase)
            ).alias("unsettled"),
        )
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(last_cart >= first_view).alias("carted"),
            F.count_if(
                in_conversion_window(first_cart) | in_conversion_window(last_cart)
            ).alias("purchased"),
        )
    )
    unresolved_journeys = (
        funnel_counts.filter(F.col("unsettled").isNotNull())
        .select("unsettled.*")
        .select("*", join_key)
    )
    carts = funnel_events.filter(F.col("event_type") == "cart").select(
        join_key, F.col("journey").alias("cart_of"), "event_time"
    )
    carts_in_window = skew_safe_join(carts, unresolved_journeys, "key").filter(
        in_conversion_window(F.col("event_time"))
    )
    converted_journeys = (
        carts_in_window.filter(F.col("cart_of") == F.col("journey"))
        .select("journey")
        .distinct()
    )
    return (
        funnel_counts.unionByName(
            converted_journeys.select(category, F.lit(1).alias("purchased")),
            allowMissingColumns=True,
        )
        .groupBy("category_id")
        .agg(*(F.sum(step).alias(step) for step in ("viewed", "carted", "purchased")))
        .withColumn("conversion", F.col("purchased") / F.col("viewed"))
    )


def bought_together(events: DataFrame, n: int = 3) -> DataFrame:
    """For each product, return the ``n`` other products most often carted or purchased in the same session."""
    basket_events = events.filter(F.col("event_type").isin("cart", "purchase"))
    return top_partners(basket_events, "user_session", "product_id", n).select(
        F.col("item").alias("product_id"),
        "rank",
        F.col("partner").alias("other_product_id"),
        F.col("shared").alias("sessions"),
    )

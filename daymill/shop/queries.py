"""Entry points that run the shop jobs with default settings on the datasets in a data directory.

Jobs that write tables use a scratch database and return the stored results.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from daymill.shop import (
    behaviour,
    customers,
    daily,
    deliveries,
    estimates,
    export,
    reports,
)
from daymill.shop.events import with_category_levels
from daymill.shop.forecast import forecast_hourly_demand
from daymill.shop.purchase_model import score_sessions
from daymill.shop.recommendations import recommend_products
from daymill.sources.datasets import dataset_path, read_dataset
from daymill.sources.tables import register_parquet
from daymill.workspace import scratch_database

OCTOBER = datetime(2019, 10, 1), datetime(2019, 11, 1)
OCTOBER_AND_NOVEMBER = datetime(2019, 10, 1), datetime(2019, 12, 1)
REPORT_WEEK = datetime(2019, 10, 7), datetime(2019, 10, 14)
REPORT_DAY = date(2019, 10, 10)
TRAINING_CUTOFF = datetime(2019, 11, 16)
FIRST_FORECAST_DAY = date(2019, 11, 24)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "market_events")


def market_export_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each export column and count the values matching each type."""
    return export.infer_export_schema(read_dataset(spark, data_dir, "market_export"))


def market_export_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid export lines and return the quarantined lines with their rejection reasons."""
    database = scratch_database(spark, "shop")
    lines = read_dataset(spark, data_dir, "market_export")
    export.validate_export(lines, f"{database}.market_events", f"{database}.quarantine")
    return spark.table(f"{database}.quarantine")


def market_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, returning the earliest arrival date and number of copies of each."""
    return deliveries.first_deliveries(_read_events(spark, data_dir))


def late_events_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving events, and customers seen only in those events, per event date."""
    return deliveries.lateness_by_date(_read_events(spark, data_dir))


def event_types_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily table of event and distinct customer counts per category and event type."""
    database = scratch_database(spark, "shop")
    source = f"{database}.market_events"
    target = f"{database}.event_types_daily"
    register_parquet(spark, dataset_path(data_dir, "market_events"), source)
    daily.rebuild_daily(spark, source, target)
    return daily.read_daily(spark, target)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank category codes by all-time event count."""
    return reports.top_categories(_read_events(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct products per price bin on the report day."""
    return reports.price_histogram(_read_events(spark, data_dir), REPORT_DAY)


def brand_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count October events for the brand ``apple`` versus all other brands combined."""
    return reports.brand_vs_rest(_read_events(spark, data_dir), "apple", *OCTOBER)


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and price total for each hour of the report week."""
    return reports.hourly_sales(_read_events(spark, data_dir), *REPORT_WEEK)


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return October's mean event count and price total by hour of day."""
    return reports.hour_of_day_profile(_read_events(spark, data_dir), *OCTOBER)


def hourly_purchases_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly purchases, buyers and revenue for October and November, zero-filling missing hours."""
    return reports.gapless_hourly_purchases(
        _read_events(spark, data_dir), *OCTOBER_AND_NOVEMBER
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the first three levels of the category path to each event."""
    return with_category_levels(_read_events(spark, data_dir))


def category_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts, distinct customers and revenue over the category hierarchy."""
    return reports.category_tree_totals(_read_events(spark, data_dir))


def top_brands_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brands by event count in each second-level category."""
    return reports.top_brands_per_category(_read_events(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most purchased products."""
    return reports.top_products(_read_events(spark, data_dir))


def brand_revenue_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per brand with its previous value and running total."""
    return reports.running_brand_revenue(_read_events(spark, data_dir))


def brand_chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's total days and longest streak in its category's daily top three."""
    return reports.brand_chart_streaks(_read_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history for each product."""
    return reports.price_history(_read_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-cart-to-purchase conversion funnel per category."""
    return behaviour.purchase_funnel(_read_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end times, activity counts and revenue of each session."""
    return behaviour.session_summary(_read_events(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new visit after more than 30 minutes of inactivity."""
    return behaviour.user_visits(_read_events(spark, data_dir))


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active day count and longest streak of consecutive active days."""
    return behaviour.activity_streaks(_read_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three related products by basket co-occurrence."""
    return behaviour.bought_together(_read_events(spark, data_dir))


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily customer sketches and use them to estimate daily, monthly and all-time distinct customers."""
    table = f"{scratch_database(spark, 'shop')}.customer_sketches"
    estimates.store_customer_sketches(_read_events(spark, data_dir), table)
    return estimates.customers_by_period(spark.table(table))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price quartiles and 95th percentile per category."""
    return estimates.price_quantiles(_read_events(spark, data_dir))


def session_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of each session that starts after the training cutoff."""
    return score_sessions(_read_events(spark, data_dir), TRAINING_CUTOFF)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual hourly event counts per top-level category."""
    return forecast_hourly_demand(_read_events(spark, data_dir), FIRST_FORECAST_DAY)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user based on events before the training cutoff."""
    return recommend_products(_read_events(spark, data_dir), TRAINING_CUTOFF)


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and buyer counts for user cohorts defined by first active week."""
    return customers.retention_cohorts(_read_events(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.value_scores(_read_events(spark, data_dir))

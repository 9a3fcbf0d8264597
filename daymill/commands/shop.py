"""Jobs for the web shop: export ingestion, events, the daily table, reports and models."""

from pyspark.sql import DataFrame, SparkSession

from daymill.shop import (
    behaviour,
    customers,
    daily,
    deliveries,
    estimates,
    events,
    export,
    nightly,
    reports,
)
from daymill.shop.forecast import forecast_hourly_demand
from daymill.shop.purchase_model import score_sessions
from daymill.shop.recommendations import recommend_products


def validate_export(
    spark: SparkSession, folder: str, events_table: str, quarantine_table: str
) -> None:
    """Load the valid lines of an export and quarantine the rest with a rejection reason."""
    export.validate_export(
        export.read_export_lines(spark, folder), events_table, quarantine_table
    )


def infer_export_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Show the inferred type of each export column and the number of values matching each candidate type."""
    return export.infer_export_schema(export.read_export_lines(spark, folder))


JOBS = (
    export.ingest_export,
    validate_export,
    infer_export_schema,
    daily.load_month,
    nightly.run_nightly,
    daily.rebuild_daily,
    daily.load_missing_dates,
    daily.load_dates,
    daily.repair_date,
    daily.refresh_late_dates,
    daily.stale_dates,
    daily.resync_daily,
    deliveries.append_delivery,
    deliveries.first_deliveries,
    deliveries.lateness_by_date,
    deliveries.storage_by_date,
    events.with_category_levels,
    reports.top_categories,
    reports.price_histogram,
    reports.brand_vs_rest,
    reports.hourly_sales,
    reports.hour_of_day_profile,
    reports.gapless_hourly_purchases,
    reports.top_brands_per_category,
    reports.top_products,
    reports.category_tree_totals,
    reports.running_brand_revenue,
    reports.brand_chart_streaks,
    reports.price_history,
    behaviour.session_summary,
    behaviour.user_visits,
    behaviour.activity_streaks,
    behaviour.purchase_funnel,
    behaviour.bought_together,
    customers.retention_cohorts,
    customers.value_scores,
    estimates.store_customer_sketches,
    estimates.customers_by_period,
    estimates.price_quantiles,
    forecast_hourly_demand,
    score_sessions,
    recommend_products,
)

from datetime import date

from pyspark.sql import functions as F

from daymill.shop import queries
from daymill.shop.estimates import (
    QUANTILES,
    customers_by_period,
    price_quantiles,
    store_customer_sketches,
)
from tests.support import to_multiset, connect_duckdb

EXACT_CUSTOMER_COUNTS_SQL = """
SELECT category_id, period, count(*), count(DISTINCT user_id)
FROM (SELECT *, unnest([strftime(event_time, '%Y-%m-%d'), strftime(event_time, '%Y-%m'), 'all']) AS period
      FROM market_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL)
GROUP BY ALL"""


def test_customer_estimates_are_close_to_exact_counts(spark, datasets):
    exact_counts = {
        row[:2]: row[2:]
        for row in connect_duckdb(datasets).sql(EXACT_CUSTOMER_COUNTS_SQL).fetchall()
    }
    actual = queries.distinct_customers_approx(spark, datasets).collect()
    assert len(actual) == len(exact_counts)
    for category, period, event_count, estimated_customers in actual:
        exact_events, exact_customers = exact_counts[category, period]
        assert event_count == exact_events
        assert abs(estimated_customers - exact_customers) <= max(
            0.05 * exact_customers, 2
        )


def test_merged_daily_sketches_count_returning_customers_once(spark, table):
    for day, first_user_id in [(1, 0), (2, 40_000), (2, 50_000)]:
        users_df = spark.range(first_user_id, first_user_id + 100_000).toDF("user_id")
        events_df = users_df.withColumns(
            {"event_date": F.lit(date(2019, 10, day)), "category_id": F.lit(1)}
        )
        store_customer_sketches(events_df, table)
    monthly_row = (
        customers_by_period(spark.table(table)).filter("period = '2019-10'").first()
    )
    assert monthly_row.event_count == 200_000
    assert abs(monthly_row.customers - 150_000) < 0.05 * 150_000
    assert all(len(row.customer_sketch) < 9_000 for row in spark.table(table).collect())


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, datasets):
    prices_sql = "SELECT category_id, list(price) FROM market_events WHERE price IS NOT NULL GROUP BY ALL"
    prices_by_category = dict(connect_duckdb(datasets).sql(prices_sql).fetchall())
    actual = queries.price_quantiles_approx(spark, datasets).collect()
    assert to_multiset([row[:2] for row in actual]) == to_multiset(
        [(category, len(prices)) for category, prices in prices_by_category.items()]
    )
    for row in actual:
        prices = prices_by_category[row.category_id]
        for name, quantile in QUANTILES.items():
            assert row[name] in prices
            assert (
                sum(price < row[name] for price in prices) / len(prices)
                <= quantile + 0.01
            )
            assert (
                sum(price <= row[name] for price in prices) / len(prices)
                >= quantile - 0.01
            )


def test_quantile_rank_error_is_bounded_across_group_sizes(spark):
    group_sizes_df = spark.range(1, 1500, 7).toDF("category_id")
    events_df = group_sizes_df.withColumn(
        "price", F.explode(F.sequence(F.lit(1), "category_id"))
    ).repartition(5)
    for row in price_quantiles(events_df).collect():
        for name, quantile in QUANTILES.items():
            assert (
                abs(row[name] - quantile * row.priced_count)
                <= 1 + 0.005 * row.priced_count
            )

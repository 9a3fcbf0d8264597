from datetime import date

import pytest

from daymill.plans.inspection import scan_details
from daymill.shop.daily import load_missing_dates
from daymill.shop.deliveries import append_delivery_once
from daymill.shop.nightly import nightly_reports, run_nightly
from tests.support import to_multiset, make_event, create_df

RUN_DATE = date(2019, 12, 2)
HISTORICAL_EVENTS = [
    make_event("2019-11-25 23:00", "2019-11-25", brand="apple"),
    make_event("2019-12-01 08:00", "2019-12-01", price=1.0),
]
NEW_EVENTS = [
    make_event("2019-12-01 08:30", "2019-12-02", price=2.0),
    *[
        make_event(
            "2019-12-02 09:00", "2019-12-02", brand="apple", price=15.0, product_id=1
        )
    ]
    * 2,
    make_event(None, "2019-12-02"),
]
EXPECTED_REPORT_ROWS = [
    *[("daily", 1, None)] * 2,
    ("daily", 2, None),
    ("price", 1, None),
    ("hourly", 2, 3.0),
    ("hourly", 2, 30.0),
    *[("brand", 2, None)] * 2,
]


@pytest.fixture
def tables(spark, database):
    table_names = [f"{database}.{name}" for name in ("events", "daily", "reports")]
    append_delivery_once(
        create_df(spark, "market_events", HISTORICAL_EVENTS), table_names[0]
    )
    load_missing_dates(spark, *table_names[:2])
    return table_names


def test_nightly_run_completes_partial_delivery_and_is_idempotent(spark, tables):
    append_delivery_once(create_df(spark, "market_events", NEW_EVENTS[:2]), tables[0])
    for _ in range(2):
        reports = run_nightly(
            create_df(spark, "market_events", NEW_EVENTS), *tables, RUN_DATE
        )
        assert to_multiset(
            reports.select("report", "total", "price_sum")
        ) == to_multiset(EXPECTED_REPORT_ROWS)
        assert to_multiset(spark.table(tables[0]).drop("event_date")) == to_multiset(
            create_df(spark, "market_events", HISTORICAL_EVENTS + NEW_EVENTS)
        )


def test_each_report_prunes_partitions_to_its_date_range(spark, tables):
    reports = nightly_reports(spark.table(tables[0]), spark.table(tables[1]), RUN_DATE)
    date_ranges = [
        ("2019-12-02", "2019-12-02"),
        ("2019-11-26", "2019-12-02"),
        ("2019-12-01", "2019-12-31"),
    ]
    for partition_filter, (start_date, end_date) in zip(
        scan_details(reports, "PartitionFilters"), date_ranges, strict=True
    ):
        assert (
            f">= {start_date}" in partition_filter
            and f"<= {end_date}" in partition_filter
        )

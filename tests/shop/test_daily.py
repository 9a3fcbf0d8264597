from datetime import date

import pytest

from daymill.plans.inspection import scan_details
from daymill.shop import daily
from daymill.shop.deliveries import append_delivery, storage_by_date
from daymill.shop.events import on_dates
from daymill.sources.datasets import read_dataset
from daymill.sources.tables import describe_table, drop_partition, get_distinct_values
from tests.support import to_multiset, data_dir, make_event, create_df

MON = date(2019, 11, 4)
TUE = date(2019, 11, 5)
WED = date(2019, 11, 6)

ON_TIME_EVENTS = [
    make_event("2019-11-04 10:00", "2019-11-04", user_id=1),
    make_event("2019-11-05 00:00", "2019-11-05", user_id=1),
    make_event(None, "2019-11-05", user_id=1),
]
LATE_EVENTS = [
    make_event("2019-11-04 23:59:59", "2019-11-06", user_id=1),
    make_event("2019-11-04 12:00", "2019-11-06", user_id=2),
    make_event("2019-11-06 12:00", "2019-11-06"),
]


@pytest.fixture
def source(spark, database, table):
    """Create an events table, load the daily ``table`` from it, then append late-arriving events to the source."""
    source_table = f"{database}.events"
    append_delivery(create_df(spark, "market_events", ON_TIME_EVENTS), source_table)
    assert daily.load_missing_dates(spark, source_table, table) == [
        "2019-11-04",
        "2019-11-05",
    ]
    append_delivery(create_df(spark, "market_events", LATE_EVENTS), source_table)
    return source_table


def counts(spark, table):
    return sorted(
        spark.table(table)
        .select("event_date", "event_count", "distinct_customer_count")
        .collect()
    )


def get_partition_files(spark, table, event_date):
    return {file for file in spark.table(table).inputFiles() if str(event_date) in file}


def test_only_missing_dates_are_loaded(spark, source, table):
    original_files = set(spark.table(table).inputFiles())
    assert daily.load_missing_dates(spark, source, table) == ["2019-11-06"]
    assert daily.load_missing_dates(spark, source, table) == []
    assert counts(spark, table) == [(MON, 1, 1), (TUE, 1, 1), (WED, 1, 0)]
    assert original_files < set(spark.table(table).inputFiles())


def test_load_uses_partition_pruning_and_predicate_pushdown(spark, source):
    (partition_filter,) = scan_details(
        on_dates(spark.table(source), [MON, WED]), "PartitionFilters"
    )
    assert "IN (2019-11-04,2019-11-06)" in partition_filter
    unpartitioned_df = read_dataset(spark, data_dir("sf0.001"), "market_events")
    (pushed_filters,) = scan_details(
        on_dates(unpartitioned_df, [MON, WED]), "PushedFilters"
    )
    assert (
        "GreaterThanOrEqual(event_time,2019-11-04T00:00), LessThan(event_time,2019-11-07T00:00)"
        in pushed_filters
    )
    assert (
        scan_details(get_distinct_values(spark, source, "event_date"), "Location") == []
    )


def test_orphan_files_from_interrupted_load_do_not_mark_date_as_loaded(
    spark, source, table
):
    unregistered_partition_path = (
        f"{describe_table(spark, table)['location']}/event_date={WED}"
    )
    spark.table(table).drop("event_date").write.parquet(unregistered_partition_path)
    assert daily.load_missing_dates(spark, source, table) == ["2019-11-06"]
    assert counts(spark, table) == [(MON, 1, 1), (TUE, 1, 1), (WED, 1, 0)]


def test_repair_date_includes_late_arriving_events(spark, source, table):
    original_files = get_partition_files(spark, table, TUE)
    assert daily.repair_date(spark, source, table, MON) == ["2019-11-04", "2019-11-06"]
    assert daily.repair_date(spark, source, table, date(2001, 1, 1)) == []
    assert counts(spark, table) == [(MON, 3, 2), (TUE, 1, 1), (WED, 1, 0)]
    assert get_partition_files(spark, table, TUE) == original_files


def test_incremental_refresh_matches_full_rebuild_and_preserves_other_partitions(
    spark, source, table
):
    original_files = get_partition_files(spark, table, TUE)
    for _ in range(2):
        assert daily.refresh_late_dates(spark, source, table, loaded_through=TUE) == [
            "2019-11-04",
            "2019-11-06",
        ]
    marked_df = daily.mark_refreshed(spark.table(table), ["2019-11-04", "2019-11-06"])
    assert dict(marked_df.select("event_date", "refreshed").collect()) == {
        MON: True,
        TUE: False,
        WED: True,
    }
    rebuilt_df = daily.daily_counts(spark.table(source)).filter(
        "event_date IS NOT NULL"
    )
    assert to_multiset(daily.read_daily(spark, table)) == to_multiset(rebuilt_df)
    assert get_partition_files(spark, table, TUE) == original_files


def test_resync_reconciles_stale_missing_and_dropped_partitions(spark, source, table):
    drop_partition(spark, source, {"event_date": TUE})
    assert to_multiset(daily.resync_daily(spark, source, table)) == to_multiset(
        [(MON, 3, 1), (TUE, 0, 1), (WED, 1, 0)]
    )
    assert counts(spark, table) == [(MON, 3, 2), (WED, 1, 0)]
    stale_df = daily.stale_dates(spark.table(source), spark.table(table))
    assert scan_details(stale_df, "ReadSchema") == [
        "struct<>",
        "struct<event_count:bigint>",
    ]
    assert stale_df.isEmpty()


def test_delivery_is_appended_to_date_partitions_regardless_of_column_order(
    spark, source
):
    delivery_df = create_df(
        spark, "market_events", [*LATE_EVENTS, make_event("2019-11-07", "2019-11-07")]
    )
    report = append_delivery(delivery_df.select(*reversed(delivery_df.columns)), source)
    assert to_multiset(report) == to_multiset(
        [(MON, 3, 5), (TUE, 1, 1), (WED, 1, 2), (date(2019, 11, 7), 0, 1), (None, 1, 1)]
    )
    assert (MON, 5, 2, 3) in to_multiset(storage_by_date(spark, source))

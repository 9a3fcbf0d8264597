from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from daymill.operators import screening
from daymill.plans.inspection import operators
from daymill.shop.deliveries import first_deliveries
from daymill.shop.events import EVENT_COLUMNS, with_event_date
from daymill.sources.datasets import read_dataset
from tests.support import to_multiset, make_event, create_df, write_datasets


def test_deduplication_skips_shuffle_for_most_unique_events(spark, tmp_path):
    rows = [make_event("2019-10-10", user_id=n % 2_000) for n in range(2_100)]
    deduplicated_df = first_deliveries(
        read_dataset(
            spark, write_datasets(tmp_path, {"market_events": rows}), "market_events"
        )
    )
    # input_file_name() is only set in the task that scanned the row, so it is empty after a shuffle.
    row_counts = to_multiset(
        deduplicated_df.select(
            "copies", (F.input_file_name() != "").alias("unshuffled")
        )
    )
    assert (
        row_counts[1, True] > 1_800
        and row_counts[2, False] == 100
        and row_counts.total() == 2_000
    )


def test_deduplication_skips_bloom_filter_when_all_rows_are_duplicated(spark):
    rows = [make_event("2019-10-10", user_id=n) for n in range(100)]
    deduplicated_df = first_deliveries(create_df(spark, "market_events", rows * 2))
    assert "BroadcastExchange" not in operators(deduplicated_df)
    assert to_multiset(deduplicated_df.select("user_id", "copies")) == to_multiset(
        [(n, 2) for n in range(100)]
    )


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_duplicates_must_match_on_all_event_columns(spark, monkeypatch, filter_is_full):
    if filter_is_full:
        monkeypatch.setattr(screening, "MOST_KEYS_PER_WORD", 0)
    event = (datetime(2019, 10, 10), "view", 1, 2, "a.b", "acme", 1.5, 3, "s")
    alternate_values = (datetime(2019, 10, 11), "View", 4, 5, "", "acme ", -1.5, 6, "S")
    variants = [
        (*event[:n], value, *event[n + 1 :])
        for n in range(9)
        for value in (alternate_values[n], None)
    ]
    null_event = (None,) * 9
    early_date = date(2019, 10, 11)
    late_date = date(2019, 10, 20)
    deliveries = [
        (*event, late_date),
        (*event, early_date),
        (*event, late_date),
        *((*fields, late_date) for fields in [null_event, null_event, *variants]),
    ]
    rows = [
        dict(zip([*EVENT_COLUMNS, "arrival_date"], row, strict=True))
        for row in deliveries
    ]
    assert to_multiset(
        first_deliveries(
            with_event_date(create_df(spark, "market_events", rows)).repartition(3)
        )
    ) == to_multiset(
        [
            (*event, early_date, 3),
            (*null_event, late_date, 2),
            *((*fields, late_date, 1) for fields in variants),
        ]
    )


def test_negative_zero_price_is_normalized_to_zero(spark):
    rows = [make_event("2019-10-10", user_id=n, price=-0.0) for n in range(10)]
    deduplicated_df = first_deliveries(
        create_df(spark, "market_events", [*rows, rows[0] | {"price": 0.0}])
    )
    assert to_multiset(
        deduplicated_df.select(F.col("price").cast("string"), "copies")
    ) == {("0.0", 2): 1, ("0.0", 1): 9}

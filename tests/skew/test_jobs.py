from datetime import date

import pytest
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.operators.joins import JoinStrategy
from daymill.plans.inspection import operators, scan_details
from daymill.skew import lookups
from daymill.skew.lookups import (
    count_list_matches,
    count_stored_matches,
    look_up_events,
    store_id_counts,
)
from daymill.skew.samples import draw_samples, read_samples
from daymill.skew.synthetic import build_skewed_table, city_label, generate_source_ids
from daymill.sources.datasets import read_dataset
from daymill.sources.tables import describe_table, partition_columns
from tests.support import to_multiset, data_dir, create_df

EXPECTED_MATCH_COUNTS = to_multiset([("tiny", 3, 6), ("big", 3, 1), ("blank", 1, 0)])


@pytest.fixture
def events(spark):
    return create_df(
        spark,
        "city_events",
        [{"event_id": event_id, "city": "x"} for event_id in "aaabc"],
    )


@pytest.fixture
def lists(spark):
    rows = [
        ("a", "tiny"),
        ("a", "tiny"),
        (None, "tiny"),
        ("A", "big"),
        ("b", "big"),
        ("z", "big"),
        (None, "blank"),
    ]
    return create_literal_df(spark, rows, "event_id string, list_name string")


@pytest.mark.parametrize(
    ("strategy", "limit_bytes", "joins"),
    [
        (JoinStrategy.AUTO, None, ["BroadcastHashJoin"]),
        (JoinStrategy.AUTO, 10, ["BroadcastHashJoin", "SortMergeJoin"]),
        (JoinStrategy.BROADCAST, None, ["BroadcastHashJoin"]),
        (JoinStrategy.BROADCAST, 10, ["BroadcastHashJoin", "SortMergeJoin"]),
        (JoinStrategy.MERGE, None, ["SortMergeJoin"]),
        (JoinStrategy.SHUFFLE_HASH, None, ["ShuffledHashJoin"]),
    ],
)
def test_join_strategies_produce_expected_plans_and_same_counts(
    events, lists, strategy, limit_bytes, joins
):
    """Lists over the broadcast limit use a sort-merge join after a broadcast join prefilters the events."""
    counts = count_list_matches(
        events, lists, default=strategy, limit_bytes=limit_bytes
    )
    assert [name for name in operators(counts) if name.endswith("Join")] == joins
    assert to_multiset(counts) == EXPECTED_MATCH_COUNTS


def test_join_strategy_is_configurable_per_list(events, lists):
    strategies = {
        "tiny": "broadcast",
        "big": "merge",
        "blank": "auto",
        "unknown": "merge",
    }
    counts = count_list_matches(events, lists, strategies)
    assert {"BroadcastHashJoin", "SortMergeJoin"} <= set(operators(counts))
    assert to_multiset(counts) == EXPECTED_MATCH_COUNTS


def test_join_on_stored_id_counts_uses_bucketed_scan(spark, events, lists, table):
    store_id_counts(events.repartition(3), table, buckets=4)
    counts = count_stored_matches(spark.table(table), lists)
    assert scan_details(counts, "Bucketed") == ["true"]
    assert to_multiset(counts) == EXPECTED_MATCH_COUNTS


def test_bucket_count_scales_with_input_size(spark, database, monkeypatch):
    monkeypatch.setattr(lookups, "BUCKET_BYTES", (30_000, 30_000))
    for name, scale in {"small": "sf0.001", "large": "sf0.01"}.items():
        store_id_counts(
            read_dataset(spark, data_dir(scale), "city_events"), f"{database}.{name}"
        )
    small_num_buckets, large_num_buckets = (
        describe_table(spark, f"{database}.{name}")["num_buckets"]
        for name in ("small", "large")
    )
    assert large_num_buckets >= 4 * small_num_buckets


def test_lookup_result_does_not_rescan_events(spark, lists):
    result_df = look_up_events(
        read_dataset(spark, data_dir("sf0.001"), "city_events"), lists
    )
    assert scan_details(result_df, "Location") == []


def test_lookup_returns_same_events_when_lists_exceed_broadcast_limit(events, lists):
    result_df = look_up_events(events, lists, limit_bytes=10)
    assert to_multiset(result_df) == to_multiset(look_up_events(events, lists))
    assert dict(result_df.groupBy("found").count().collect()) == {True: 7, False: 4}


def test_city_label_boundary_values(spark):
    expected_labels = {
        0.8999: "BIG_CITY",
        0.9: "SMALL_CITY_0",
        0.9006: "SMALL_CITY_1",
        0.9999: "SMALL_CITY_100",
        0: "BIG_CITY",
    }
    df = create_literal_df(spark, zip(expected_labels), "draw double")
    assert (
        dict(df.select("draw", city_label(F.col("draw"))).collect()) == expected_labels
    )


def test_builds_synthetic_skewed_table_and_draws_deterministic_samples(
    spark, database, table
):
    build_skewed_table(
        generate_source_ids(spark, 200_000), table, date(2020, 11, 1), days=4
    )
    events = spark.table(table)
    assert partition_columns(spark, table) == ["date"]
    assert events.filter(
        "city = 'BIG_CITY' AND skew_key = 'big_event'"
    ).count() == pytest.approx(180_000, rel=0.01)

    match_counts = draw_samples(events, database)
    initial_samples = to_multiset(read_samples(spark, database))
    # IDs are unique here, so each sample's match count equals its row count.
    assert match_counts == dict(
        read_samples(spark, database).groupBy("sample_name").count().collect()
    )
    assert match_counts["sample_small"] == 100
    assert to_multiset(spark.table(f"{database}.sample_small")) <= to_multiset(
        spark.table(f"{database}.sample")
    )
    draw_samples(events, database)
    assert to_multiset(read_samples(spark, database)) == initial_samples

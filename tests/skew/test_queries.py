import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daymill.skew import queries, sql
from daymill.skew.samples import SAMPLE_FRACTIONS
from daymill.sources.datasets import read_dataset
from tests.support import (
    assert_matches_sql,
    assert_native_plan,
    to_multiset,
    connect_duckdb,
)

EXPECTED_SQL = {
    queries.skewed_events_build: sql.SKEWED_EVENTS_BUILD,
    queries.sample_join_counts: sql.LIST_MATCH_COUNTS,
    queries.join_sort_merge: sql.LIST_MATCH_COUNTS,
    queries.join_forced_broadcast: sql.LIST_MATCH_COUNTS,
    queries.join_bucketed: sql.LIST_MATCH_COUNTS,
    queries.listed_events_lookup: sql.LISTED_EVENTS_LOOKUP,
    queries.skew_key_join: sql.TAGGED_EVENTS,
    queries.join_salted: sql.TAGGED_EVENTS,
    queries.city_event_counts: sql.CITY_EVENT_COUNTS,
    queries.agg_rebalanced: sql.CITY_EVENT_COUNTS,
    queries.agg_salted: sql.CITY_EVENT_COUNTS,
    queries.city_distinct_events: sql.CITY_DISTINCT_EVENTS,
    queries.sum_by_key: sql.SUM_BY_KEY,
    queries.word_count: sql.WORD_COUNT,
    queries.key_skew_profile: sql.KEY_SKEW_PROFILE,
}


@pytest.fixture
def logged(datasets):
    return (
        connect_duckdb(datasets)
        .sql("SELECT event_id, city, skew_key, event_date FROM city_events")
        .fetchall()
    )


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, datasets, query):
    result_df = query(spark, datasets)
    assert_native_plan(result_df)
    assert_matches_sql(result_df, EXPECTED_SQL[query], datasets)


def test_samples_have_expected_sizes_and_are_subsets_of_source(spark, datasets, logged):
    sampled_rows = queries.event_samples_draw(spark, datasets).collect()
    for name, fraction in SAMPLE_FRACTIONS.items():
        id_counts = Counter(
            row.event_id for row in sampled_rows if row.sample_name == name
        )
        assert id_counts <= Counter(row[0] for row in logged)
        assert (
            abs(id_counts.total() - len(logged) * fraction)
            <= 5 * math.sqrt(len(logged) * fraction) + 3
        )


def test_shards_are_balanced_and_preserve_all_rows(spark, datasets, logged):
    sharded_rows = queries.city_events_even_shards(spark, datasets).collect()
    assert to_multiset([row[:4] for row in sharded_rows]) == to_multiset(logged)
    shard_sizes = Counter(row.shard for row in sharded_rows)
    expected_size = len(logged) / 30
    assert set(shard_sizes) <= set(range(30))
    assert all(
        abs(shard_sizes[shard] - expected_size) <= 5 * math.sqrt(expected_size) + 5
        for shard in range(30)
    )


def test_balanced_sample_is_deterministic_and_weights_sum_to_source_count(
    spark, datasets, logged
):
    sampled_rows = queries.city_balanced_sample(spark, datasets).collect()
    city_counts = Counter(row[1] for row in logged)
    assert Counter(row.city for row in sampled_rows) == {
        city: min(count, 100) for city, count in city_counts.items()
    }
    assert to_multiset([row[:3] for row in sampled_rows]) <= to_multiset(
        [(city, event_id, day) for event_id, city, _, day in logged]
    )
    assert sum(row.weight for row in sampled_rows) == pytest.approx(len(logged))
    assert to_multiset(queries.city_balanced_sample(spark, datasets)) == to_multiset(
        sampled_rows
    )


def test_table_profile_reports_schema_row_count_and_size(spark, datasets):
    expected_schemas = {
        "city_events": "event_id:string,city:string,skew_key:string,event_date:string",
        "event_lists": "event_id:string,list_name:string",
        "skew_tags": "skew_key:string,tag_name:string,weight:int",
    }
    profile = queries.table_profile(spark, datasets).collect()
    assert {row.table_name: row.table_schema for row in profile} == expected_schemas
    assert all(
        row.size_bytes
        >= row.row_count
        == len(connect_duckdb(datasets).view(row.table_name))
        for row in profile
    )


def test_hot_key_estimates_are_within_tolerance_of_exact_counts(spark, datasets):
    events = connect_duckdb(datasets).view("market_events")
    hot_keys = queries.hot_keys_approx(spark, datasets).collect()
    for column in ("user_id", "product_id", "category_id", "brand"):
        exact_counts = Counter(
            str(value)
            for (value,) in events.select(column).fetchall()
            if value is not None
        )
        estimates = {
            row.key_value: row.estimated_rows
            for row in hot_keys
            if row.column_name == column
        }
        threshold = len(events) / 100
        assert {
            value for value, count in exact_counts.items() if count >= threshold
        } <= set(estimates)
        assert all(
            abs(estimate - exact_counts[value]) <= threshold / 2 <= exact_counts[value]
            for value, estimate in estimates.items()
        )


def test_predicted_shuffle_balance_matches_actual_partition_sizes(
    spark, datasets, logged
):
    predicted = (
        queries.shuffle_balance(spark, datasets)
        .filter(F.col("column_name") == "city")
        .collect()
    )
    shuffled_df = read_dataset(spark, datasets, "city_events").repartition(30, "city")
    actual = dict(shuffled_df.groupBy(F.spark_partition_id()).count().collect())
    assert {row.task: row.row_count for row in predicted} == actual
    assert all(
        row.load == pytest.approx(row.row_count * 30 / len(logged)) for row in predicted
    )

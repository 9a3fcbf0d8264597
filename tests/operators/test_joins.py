import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.operators.joins import (
    JoinStrategy,
    null_safe_join,
    salted_join,
    resolve_join_strategy,
    skew_safe_join,
)
from daymill.operators.salting import find_salts, salted_count, allocate_salts
from daymill.operators.screening import apply_bloom_filter
from daymill.plans.inspection import operators
from daymill.plans.sizing import measured_bytes
from daymill.session import scoped_settings
from tests.support import to_multiset, few_examples

keys = st.sampled_from([None, "hot", "hot", "warm", "cold"])
join_rows = st.lists(st.tuples(keys, st.integers(0, 1)), min_size=5, max_size=20)
salt_counts = st.dictionaries(keys, st.integers(1, 5))


@pytest.fixture
def mostly_copies(spark):
    """Return a skewed DataFrame with 90% identical rows, which a content-based salt could not distribute."""
    return spark.range(20_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(-1).alias("key")
    )


@few_examples
@given(join_rows, join_rows, salt_counts, salt_counts)
def test_salting_preserves_join_and_count_results(
    spark, left_rows, right_rows, left_salts, right_salts
):
    dfs = create_literal_df(spark, left_rows, "key string, a int"), create_literal_df(
        spark, right_rows, "key string, b int"
    )
    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key is not None and key == right_key
    ]
    assert to_multiset(
        salted_join(*dfs, "key", left_salts, right_salts)
    ) == to_multiset(expected)
    assert to_multiset(salted_count(dfs[0], "key", left_salts)) == to_multiset(
        dfs[0].groupBy("key").count()
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_left_joins_only_allow_salting_left_side(spark, how):
    left_df = create_literal_df(
        spark, zip(["hot", "hot", "lonely", "lonely", "cold", None]), "key string"
    )
    right_df = create_literal_df(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, b int"
    )
    joined_df = salted_join(
        left_df, right_df, "key", {"hot": 4, "lonely": 3, None: 2}, {}, how
    )
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", how))
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(left_df, right_df, "key", {}, {"hot": 4}, how)


def test_null_join_keys_are_distributed_across_partitions(spark):
    null_keys_df = spark.range(8_000).select(
        F.when(F.col("id") == 0, 0).cast("bigint").alias("key")
    )
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_safe_join(
            null_keys_df, spark.range(5).toDF("key"), "key", "left", limit_bytes=0
        )
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 3_000
        )


def test_hot_key_detection_preserves_key_type(mostly_copies):
    assert find_salts(mostly_copies, "key") == {-1: 32}


def test_salt_count_scales_with_key_frequency(spark):
    assert allocate_salts(spark, {"hot": 900, "warm": 99, None: 1}) == {
        "hot": 32,
        "warm": 4,
        None: 1,
    }


@pytest.mark.parametrize("hot_side_first", [True, False])
def test_hot_key_is_distributed_across_partitions(spark, mostly_copies, hot_side_first):
    dfs = [mostly_copies, spark.range(-1, 20_000).toDF("key")]
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_safe_join(
            *(dfs if hot_side_first else reversed(dfs)), "key", limit_bytes=1000
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert "BroadcastExchange" not in operators(joined_df)
    assert sum(partition_sizes) == 20_000
    assert max(partition_sizes) < 6_000


def test_small_side_is_broadcast_without_shuffle(spark, mostly_copies):
    plan = operators(skew_safe_join(mostly_copies, spark.range(5).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan
    assert "Exchange" not in plan


def test_requested_broadcast_falls_back_to_merge_above_size_limit(spark):
    df = spark.range(100).select(
        F.repeat(F.lit("x"), 1000).alias("text"), F.array("id").alias("ids")
    )
    assert 100_000 < measured_bytes(df) < 110_000
    assert (
        resolve_join_strategy(df, JoinStrategy.BROADCAST, limit_bytes=50_000)
        is JoinStrategy.MERGE
    )
    assert resolve_join_strategy(df, JoinStrategy.AUTO) is JoinStrategy.BROADCAST


@pytest.mark.parametrize(
    ("most_words", "most_kept"), [(10_000, 2_500), (100, 12_000), (10, 100_000)]
)
def test_bloom_filter_keeps_all_matches_and_limits_false_positives_until_saturated(
    spark, most_words, most_kept
):
    filtered_df = apply_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"], most_words
    )
    assert filtered_df.filter("id % 100 = 0").count() == 1_000
    assert filtered_df.count() <= most_kept


def test_bloom_filter_is_skipped_for_mismatched_key_types(spark):
    assert (
        apply_bloom_filter(
            spark.range(10), spark.range(5).selectExpr("int(id) AS id"), ["id"]
        ).count()
        == 10
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_literal_df(spark, [(None, 1), ("a", 2)], "key string, a int")
    right_df = create_literal_df(spark, [(None, 3)], "key string, b int")
    assert to_multiset(
        null_safe_join(left_df, right_df, ["key"], "left")
    ) == to_multiset([(None, 1, 3), ("a", 2, None)])

import math
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.operators.frequencies import (
    count_words,
    heavy_hitters,
    most_frequent_values,
)
from daymill.operators.sampling import (
    is_sampled,
    sample_per_group,
    with_random_bucket,
    with_random_key,
)
from daymill.session import scoped_settings
from tests.support import to_multiset

NUM_COPIES = 30_000


@pytest.fixture
def copies_file(tmp_path):
    pq.write_table(
        pa.table({"key": ["same"] * NUM_COPIES}),
        tmp_path / "copies.parquet",
        row_group_size=1000,
    )
    return str(tmp_path / "copies.parquet")


def test_random_keys_are_independent_of_file_splits(spark, copies_file):
    baseline = to_multiset(with_random_key(spark.read.parquet(copies_file), "random"))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert (
            to_multiset(with_random_key(spark.read.parquet(copies_file), "random"))
            == baseline
        )
    assert len(baseline) == NUM_COPIES
    assert not baseline & to_multiset(
        with_random_key(spark.read.parquet(copies_file), "random", seed=1)
    )


@pytest.mark.parametrize("from_file", [True, False])
def test_duplicate_rows_are_distributed_evenly_across_buckets(
    spark, copies_file, from_file
):
    df = (
        spark.read.parquet(copies_file)
        if from_file
        else spark.range(NUM_COPIES).select(F.lit("same").alias("key"))
    )
    bucket_sizes = dict(
        with_random_bucket(df, "bucket", 30).groupBy("bucket").count().collect()
    )
    assert sorted(bucket_sizes) == list(range(30))
    assert all(
        abs(size - NUM_COPIES / 30) < 5 * math.sqrt(NUM_COPIES / 30)
        for size in bucket_sizes.values()
    )


def test_samples_with_different_names_are_independent(spark, copies_file):
    keyed_df = with_random_key(spark.read.parquet(copies_file), "random")
    outcome_counts = to_multiset(
        keyed_df.select(
            is_sampled(F.col("random"), 0.1, "one"),
            is_sampled(F.col("random"), 0.5, "other"),
        )
    )
    assert outcome_counts[True, True] == pytest.approx(0.05 * NUM_COPIES, rel=0.1)
    assert outcome_counts[True, False] == pytest.approx(0.05 * NUM_COPIES, rel=0.1)


def test_stratified_sample_is_capped_and_weighted_by_group_size(spark):
    rows = [("big", n) for n in range(5000)] + [(None, 1)] * 200 + [("small", 2)] * 3
    sampled_rows = sample_per_group(
        create_literal_df(spark, rows, "city string, n int"), "city", 100
    ).collect()
    assert Counter((row.city, row.weight) for row in sampled_rows) == {
        ("big", 50.0): 100,
        (None, 2.0): 100,
        ("small", 1.0): 3,
    }
    assert not to_multiset([row[:2] for row in sampled_rows]) - to_multiset(rows)
    assert 30 < sum(row.n >= 2500 for row in sampled_rows) < 70


def test_words_are_counted(spark):
    lines_df = create_literal_df(
        spark, zip(["a ab abc", "a ac abc", "b b ab abc"]), "line string"
    )
    assert dict(count_words(lines_df, "line").collect()) == {
        "a": 2,
        "ab": 2,
        "abc": 3,
        "ac": 1,
        "b": 2,
    }


def test_columns_of_different_types_are_profiled_together(spark):
    df = create_literal_df(
        spark,
        [("x", 9), (None, 10), ("x", None), (None, 2**62 + 1)],
        "text string, id bigint",
    )
    assert to_multiset(most_frequent_values(df, ["text", "id"], n=3)) == to_multiset(
        [
            ("text", 1, None, 2, 0.5, 2),
            ("text", 2, "x", 2, 0.5, 2),
            ("id", 1, None, 1, 0.25, 4),
            ("id", 2, "10", 1, 0.25, 4),
            ("id", 3, str(2**62 + 1), 1, 0.25, 4),
        ]
    )


def test_heavy_hitters_stay_within_error_bounds_when_sketches_overflow(spark):
    row_id, num_rows = F.col("id"), 400_000
    key = (
        F.when(row_id % 100 == 0, "spread")
        .when(row_id % 250 == 1, "light")
        .when(row_id < 4_200, "early")
        .when(row_id % 10 == 7, None)
        .otherwise((row_id % 50_000).cast("string"))
    )
    df = spark.range(num_rows, numPartitions=7).select(key.alias("key"))
    exact_counts = dict(df.groupBy("key").count().collect())
    estimated_counts = dict(
        heavy_hitters(df, ["key"], 0.01).drop("column_name").collect()
    )
    assert set(estimated_counts) == {"spread", "early"}
    assert all(
        abs(estimate - exact_counts[value]) < 0.0025 * num_rows
        for value, estimate in estimated_counts.items()
    )

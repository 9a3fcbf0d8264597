from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.operators.ranking import (
    top_scores_per_group,
    number_rows,
    top_n,
    top_n_per_group,
)
from daymill.operators.runs import StreakMethod, consecutive_runs, longest_streaks
from daymill.plans.inspection import operators
from daymill.session import scoped_settings
from tests.support import to_multiset, few_examples

keyed_numbers = st.lists(
    st.tuples(st.sampled_from([None, "a", "b"]), st.none() | st.integers(-3, 9)),
    min_size=20,
)


def test_top_n_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    plan = operators(top_n_per_group(df, ["group"], [F.desc("id")], 2))
    assert plan.index("WindowGroupLimit") < plan.index("Exchange")
    assert "TakeOrderedAndProject" in operators(top_n(df, [F.desc("id")], 2))
    assert to_multiset(top_n(df, [F.desc("id")], 2)) == to_multiset(
        [(99, 1, 1), (98, 0, 2)]
    )


@few_examples
@given(keyed_numbers, st.integers(1, 8))
def test_top_scores_match_window_rank(spark, rows, n):
    df = create_literal_df(spark, rows, "key string, score int")
    ranked_df = df.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("key").orderBy(F.desc_nulls_last("score"))),
    )
    top_scores_df = top_scores_per_group(
        df.groupBy("key", "score").count(), ["key"], "score", "count", n
    )
    assert to_multiset(top_scores_df.drop("count")) == to_multiset(
        ranked_df.filter(F.col("rank") <= n).distinct()
    )


def test_rows_are_numbered_across_partitions(spark):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_rows(
            spark.range(1000).repartition(5), [F.desc("id")], "place"
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert to_multiset(numbered_df) == to_multiset(
        [(999 - position, position) for position in range(1000)]
    )
    assert to_multiset(numbered_df.filter("id = 7")) == to_multiset([(7, 992)])


def test_consecutive_runs_report_start_end_and_length(spark):
    df = create_literal_df(
        spark,
        [("a", year) for year in (8, 1, 2, 2, 3, 5, 7, None)],
        "key string, year int",
    )
    assert to_multiset(consecutive_runs(df, ["key"], "year")) == to_multiset(
        [("a", 1, 3, 3), ("a", 5, 5, 1), ("a", 7, 8, 2)]
    )


@pytest.mark.parametrize("method", StreakMethod)
@few_examples
@given(keyed_numbers)
def test_every_method_finds_the_longest_streak(spark, method, rows):
    expected = {}
    for key in {key for key, step in rows if step is not None}:
        presence_mask = [(key, step) in rows for step in range(-3, 10)]
        expected[key] = max(
            len(list(run)) for is_present, run in groupby(presence_mask) if is_present
        )
    df = create_literal_df(spark, rows, "key string, step int")
    assert dict(longest_streaks(df, ["key"], "step", method).collect()) == expected

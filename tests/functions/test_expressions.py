from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.functions.arrays import longest_run
from daymill.functions.numbers import exact_mean, fixed_point_mean
from daymill.functions.parsing import (
    leading_year,
    parse_decimal,
    parse_id,
    parse_integer,
    parse_utc_time,
)
from daymill.functions.times import hour_start, timestamp_ntz_literal, seconds_between
from tests.support import few_examples


def apply_to_values(spark, column_fn, values, sql_type):
    df = create_literal_df(spark, zip(values), f"value {sql_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            parse_id,
            {"007": 7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "-1", "+1", " 1", "1\n", "1.0", "٣"],
        ),
        (parse_integer, {"-5": -5, str(-(2**63)): -(2**63)}, ["-", "--5", "5-", "1e3"]),
        (
            parse_decimal,
            {"-1.50": -1.5, "3": 3.0},
            ["1.", ".5", "1,5", "1e3", "NaN", "Infinity", "1.5d"],
        ),
        (
            leading_year,
            {"1999": 1999, "1999-05": 1999, "0000": 0, "20201": 2020},
            ["19??", "199", " 1999", "-199"],
        ),
        (
            parse_utc_time,
            {
                "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
                "2019-12-01 08:00:00 UTC": datetime(2019, 12, 1, 8),
            },
            [
                "2019-02-29 00:00:00",
                "2019-12-01 24:00:00",
                "2019-12-01",
                "2019-12-01T08:00:00",
                "2019-12-01 08:00:00Z",
            ],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, parse, accepted, refused
):
    refused = [*refused, "", None]
    assert apply_to_values(spark, parse, [*accepted, *refused], "string") == [
        *accepted.values(),
        *[None] * len(refused),
    ]


def test_hour_start_is_independent_of_session_time_zone(spark):
    time_in_dst_gap = datetime(2019, 10, 6, 2, 30, 15)
    timestamps = [time_in_dst_gap, datetime(1969, 12, 31, 23, 59, 59, 999), None]
    expected_hours = [datetime(2019, 10, 6, 2), datetime(1969, 12, 31, 23), None]
    assert (
        apply_to_values(spark, hour_start, timestamps, "timestamp_ntz")
        == expected_hours
    )


def test_seconds_between_ignores_dst_transitions(spark):
    seconds = seconds_between(
        timestamp_ntz_literal(date(2019, 10, 6)),
        timestamp_ntz_literal(date(2019, 10, 7)),
    )
    assert spark.range(1).select(seconds).first()[0] == 86_400


def test_longest_run_ignores_order_duplicates_and_nulls(spark):
    arrays = [
        [1, 2, 3, 5, 7, 8],
        [8, 7, 7, None, 6, 1],
        [4],
        [],
        [None],
        [2**31 - 1, 2**31 - 2],
        None,
    ]
    assert apply_to_values(spark, longest_run, arrays, "array<int>") == [
        3,
        3,
        1,
        0,
        0,
        2,
        None,
    ]


def test_exact_mean_rounds_half_up(spark):
    values = [0.001, 0.011, 0.003] * 7
    df = create_literal_df(spark, zip(values), "value double")
    assert df.agg(F.round(exact_mean(F.col("value")), 2)).first()[0] == Decimal("0.01")


def test_exact_mean_preserves_precision_for_large_values(spark):
    df = create_literal_df(
        spark, [(1, 1e13), (1, 0.001), (2, -2.5e16)], "key int, value double"
    )
    means = dict(df.groupBy("key").agg(exact_mean(F.col("value"))).collect())
    assert means == {1: Decimal("5000000000000.0005"), 2: Decimal("-2.5e16")}


def test_fixed_point_mean_preserves_ties_despite_floating_point_error(spark):
    df = create_literal_df(
        spark,
        [(1, 0.1), (1, 0.2), (2, 0.15), (2, None), (3, None)],
        "key int, value double",
    )
    means = dict(df.groupBy("key").agg(fixed_point_mean(F.col("value"), 2)).collect())
    assert means == {1: Decimal("0.15"), 2: Decimal("0.15"), 3: None}


@few_examples
@given(
    st.lists(
        st.decimals(-1000, 1000, places=12) | st.decimals(0, 1, places=3) | st.none(),
        min_size=1,
    )
)
def test_exact_mean_matches_rational_arithmetic(spark, values):
    df = create_literal_df(
        spark,
        [(None if value is None else float(value),) for value in values],
        "value double",
    )
    mean = df.repartition(3).agg(exact_mean(F.col("value"))).first()[0]
    non_null_values = [Fraction(value) for value in values if value is not None]
    assert (
        abs(Fraction(mean) - sum(non_null_values) / len(non_null_values))
        <= Fraction(1, 10**20)
        if non_null_values
        else mean is None
    )

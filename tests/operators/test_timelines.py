from datetime import datetime, timedelta
from itertools import accumulate, product

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daymill.frames import create_literal_df
from daymill.operators.timelines import constant_periods, sessionize
from tests.support import to_multiset, few_examples

START_TIME = datetime(1969, 12, 31, 20)
SESSION_GAP = timedelta(seconds=1800)


def timestamps_from_gaps(gaps):
    return [START_TIME + timedelta(seconds=elapsed) for elapsed in accumulate(gaps)]


@few_examples
@given(
    st.lists(
        st.sampled_from([0, 1, 900, 1799.5, 1800, 1800.000001, 3599, 90_000]),
        min_size=30,
    )
)
def test_sessionize_matches_sequential_reference(spark, gaps):
    sessions = []
    for ts in timestamps_from_gaps(gaps):
        if not sessions or ts - sessions[-1][-1] > SESSION_GAP:
            sessions.append([])
        sessions[-1].append(ts)
    events_df = create_literal_df(
        spark, product("ab", timestamps_from_gaps(gaps)), "key string, at timestamp_ntz"
    )
    assert to_multiset(
        sessionize(events_df.repartition(3), ["key"], "at", SESSION_GAP)
    ) == to_multiset(
        [
            (key, session_number, times[0], times[-1], len(times))
            for key in "ab"
            for session_number, times in enumerate(sessions, 1)
        ]
    )


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 3600, 14_400, 200_000]),
            st.sampled_from([1, 1, 1, 2, 3]),
        ),
        min_size=40,
    )
)
def test_constant_periods_match_sequential_reference(spark, gap_value_pairs):
    gaps, values = zip(*gap_value_pairs, strict=True)
    readings = [
        ("a", ts, value)
        for ts, value in zip(timestamps_from_gaps(gaps), values, strict=True)
    ]
    changes = [
        (ts, value, prev_value)
        for (_, ts, value), prev_value in zip(readings, [None, *values])
        if value != prev_value
    ]
    end_times = [ts for ts, _, _ in changes[1:]] + [None]
    readings_df = create_literal_df(
        spark, readings, "key string, at timestamp_ntz, value int"
    )
    assert to_multiset(
        constant_periods(readings_df.repartition(3), ["key"], "at", "value")
    ) == to_multiset(
        [
            ("a", start, end, value, prev_value)
            for (start, value, prev_value), end in zip(changes, end_times, strict=True)
        ]
    )


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 0, 1, 14_400, 200_000]), st.sampled_from([1, 1, 2, 3])
        ),
        min_size=40,
    )
)
def test_constant_periods_use_max_value_per_timestamp_for_hot_ordinary_and_null_keys(
    spark, gap_value_pairs
):
    gaps, values = zip(*gap_value_pairs, strict=True)
    keys = ["hot", "ordinary", None]
    readings = list(zip(timestamps_from_gaps(gaps), values, strict=True))
    max_value_by_ts = dict(sorted(readings))
    lagged_readings = zip(max_value_by_ts.items(), [None, *max_value_by_ts.values()])
    changes = [
        (ts, value, prev_value)
        for (ts, value), prev_value in lagged_readings
        if value != prev_value
    ]
    end_times = [ts for ts, _, _ in changes[1:]] + [None]
    periods = [
        (start, end, value, prev_value)
        for (start, value, prev_value), end in zip(changes, end_times, strict=True)
    ]
    keyed_readings = [(key, *reading) for key, reading in product(keys, readings)]
    readings_df = create_literal_df(
        spark, keyed_readings, "key string, at timestamp_ntz, value int"
    )
    assert to_multiset(
        constant_periods(
            readings_df.repartition(3), ["key"], "at", "value", F.col("key") == "hot"
        )
    ) == to_multiset([(key, *period) for key, period in product(keys, periods)])

import itertools
import re
from datetime import date, datetime

import pytest

from daymill.plans.inspection import operators, plan_text, scan_details
from daymill.session import scoped_settings
from daymill.shop import behaviour, reports
from daymill.shop.deliveries import append_delivery
from daymill.shop.events import during, with_category_levels
from tests.support import to_multiset, make_event, create_df

DAY = date(2019, 10, 10)
START = datetime(2019, 10, 10)
END = datetime(2019, 10, 11)


def create_events_df(spark, rows):
    return create_df(spark, "market_events", rows)


def test_time_range_filter_is_half_open_and_prunes_partitions(spark, table):
    timestamps = [
        "2019-10-09 23:59:59",
        "2019-10-10 00:00",
        "2019-10-10 23:59:59.999999",
        "2019-10-11 00:00",
        None,
    ]
    append_delivery(
        create_events_df(
            spark,
            [
                make_event(timestamp, user_id=n)
                for n, timestamp in enumerate(timestamps)
            ],
        ),
        table,
    )
    assert to_multiset(
        during(spark.table(table), START, END).select("user_id")
    ) == to_multiset([(1,), (2,)])

    report = reports.hourly_sales(spark.table(table), START, END)
    (partition_filters,), (pushed_filters,) = scan_details(
        report, "PartitionFilters"
    ), scan_details(report, "PushedFilters")
    assert ">= 2019-10-10" in partition_filters and "<= 2019-10-10" in partition_filters
    assert "LessThan(event_time" in pushed_filters
    assert scan_details(report, "ReadSchema") == [
        "struct<event_time:timestamp_ntz,price:double>"
    ]


def test_price_histogram_rounds_to_nearest_ten(spark):
    prices = [
        (1, 4.99),
        (1, 5.0),
        (2, 25.0),
        (3, -5.0),
        (4, -0.01),
        (5, None),
        (None, 99.0),
    ]
    events = create_events_df(
        spark,
        [
            make_event("2019-10-10", product_id=product, price=price)
            for product, price in prices
        ],
    )
    assert reports.price_histogram(events, DAY).collect() == [
        (None, 1),
        (-10, 1),
        (0, 2),
        (10, 1),
        (30, 1),
        (100, 0),
    ]


def test_category_levels_split_only_on_dots(spark):
    expected_levels = {
        "a.b_2.C d.e": ("a", "b_2", "C d"),
        "a.b": ("a", "b", ""),
        "a..c": ("a", "", "c"),
        None: (None,) * 3,
    }
    rows = with_category_levels(
        create_events_df(
            spark, [make_event(None, category_code=code) for code in expected_levels]
        )
    ).collect()
    assert {
        row.category_code: (row.cat_1, row.cat_2, row.cat_3) for row in rows
    } == expected_levels


@pytest.mark.parametrize(
    ("report", "arguments"),
    [
        (reports.top_categories, ()),
        (reports.top_brands_per_category, ()),
        (reports.price_histogram, (DAY,)),
        (reports.brand_vs_rest, ("acme", START, END)),
        (reports.hourly_sales, (START, END)),
        (reports.hour_of_day_profile, (START, END)),
    ],
)
def test_report_filters_by_event_type(spark, report, arguments):
    view_event = make_event(
        "2019-10-10 08:00", event_type="view", brand="acme", product_id=1, price=1.0
    )
    events = create_events_df(
        spark, [view_event, view_event | {"event_type": "cart", "product_id": 2}]
    )
    filtered_rows = to_multiset(report(events, *arguments, event_type="view"))
    assert (
        filtered_rows
        == to_multiset(report(create_events_df(spark, [view_event]), *arguments))
        != to_multiset(report(events, *arguments))
    )


def test_funnel_counts_only_in_order_steps(spark):
    expected_by_sequence = {
        "view cart purchase": (1, 1, 1),
        "cart view purchase": (1, 0, 0),
        "cart view purchase cart": (1, 1, 0),
        "cart purchase view cart purchase cart": (1, 1, 1),
    }
    rows = [
        make_event(
            f"2019-10-10 08:0{minute}",
            event_type=step,
            user_session="s",
            product_id=1,
            category_id=category,
        )
        for category, steps in enumerate([*expected_by_sequence, "cart purchase"])
        for minute, step in enumerate(steps.split())
    ]
    funnel = sorted(behaviour.purchase_funnel(create_events_df(spark, rows)).collect())
    assert [(row.viewed, row.carted, row.purchased) for row in funnel] == list(
        expected_by_sequence.values()
    )


def test_funnel_handles_all_five_step_sequences_without_sort_merge_join(spark):
    event_types = {"v": "view", "c": "cart", "p": "purchase"}
    sequences = ["".join(steps) for steps in itertools.product(event_types, repeat=5)]
    rows = [
        make_event(
            f"2019-10-10 08:0{minute}",
            event_type=event_types[step],
            user_session="s",
            product_id=1,
            category_id=category,
        )
        for category, steps in enumerate(sequences)
        for minute, step in enumerate(steps)
    ]
    expected = [
        (
            category,
            1,
            *(int(bool(re.search(pattern, steps))) for pattern in ("v.*c", "v.*c.*p")),
        )
        for category, steps in enumerate(sequences)
        if "v" in steps
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        funnel = behaviour.purchase_funnel(create_events_df(spark, rows))
        assert "SortMergeJoin" not in operators(funnel)
        assert to_multiset(funnel.drop("conversion")) == to_multiset(expected)


def test_session_summary_shuffles_unskewed_sessions_once_despite_null_keys(spark):
    rows = [
        make_event(
            "2019-10-10", user_session=f"s{n // 2}", user_id=n // 2, product_id=n
        )
        for n in range(100)
    ]
    plan = operators(
        behaviour.session_summary(
            create_events_df(spark, rows + [make_event(None)] * 100)
        )
    )
    assert plan.count("Exchange") == 1 and "Expand" not in plan


def test_session_summary_avoids_collect_set_for_hot_session(spark):
    events = create_events_df(
        spark,
        [
            make_event("2019-10-10", user_session="robot", product_id=n)
            for n in range(100)
        ],
    )
    assert "collect_set" not in plan_text(behaviour.session_summary(events))


@pytest.mark.parametrize("others", [0, 30, 300], ids=["all hot", "one hot", "none hot"])
def test_session_summary_counts_duplicates_but_not_null_users_or_products(
    spark, others
):
    purchase = make_event(
        "2019-10-10",
        user_session="s",
        event_type="purchase",
        user_id=1,
        product_id=1,
        price=2.5,
    )
    rows = [
        purchase,
        purchase,
        purchase | {"user_id": 2, "price": None},
        purchase
        | {"event_time": END, "event_type": "Purchase", "user_id": 3, "product_id": 2},
        purchase
        | {"event_time": None, "event_type": None, "user_id": None, "product_id": None},
        purchase | {"user_session": "S"},
        purchase | {"user_session": None},
        make_event(None, user_session=""),
        *(make_event(None, user_session=f"other {n}") for n in range(others)),
    ]
    minimal_summaries = [
        (session, None, None, 1, 0, 0, 0, 0.0)
        for session in ["", *(f"other {n}" for n in range(others))]
    ]
    assert to_multiset(
        behaviour.session_summary(create_events_df(spark, rows).repartition(3))
    ) == to_multiset(
        [
            ("s", START, END, 5, 3, 2, 3, 5.0),
            ("S", START, START, 1, 1, 1, 1, 2.5),
            *minimal_summaries,
        ]
    )


def test_price_history_shuffles_and_sorts_unskewed_products_once(spark):
    events = create_events_df(
        spark,
        [
            make_event("2019-10-10", product_id=n // 2, price=float(n))
            for n in range(400)
        ],
    )
    plan = operators(reports.price_history(events))
    assert (plan.count("Exchange"), plan.count("Sort")) == (1, 1)


def test_price_history_partitions_hot_product_by_day(spark):
    events = create_events_df(
        spark,
        [
            make_event(f"2019-10-{day}", product_id=1, price=1.0)
            for day in range(10, 30)
        ],
    )
    assert re.search(
        r"hashpartitioning\(product_id#\d+L, _day",
        plan_text(reports.price_history(events)),
    )


@pytest.mark.parametrize(
    "others", [0, 300, 3_000], ids=["all hot", "one hot", "none hot"]
)
def test_price_history_ignores_duplicates_and_nulls_and_keeps_max_price_per_timestamp(
    spark, others
):
    prices = [
        (10, -1.0),
        (10, 0.0),
        (10, None),
        (11, 0.0),
        (12, None),
        (13, -2.0),
        (14, -2.0),
        (14, 5.0),
        (None, 9.0),
    ]
    rows = [
        *(
            make_event(day and f"2019-10-{day}", product_id=-1, price=price)
            for day, price in prices * 2
        ),
        make_event("2019-10-10", price=7.0),
        *(make_event("2019-10-10", product_id=n, price=1.0) for n in range(others)),
    ]
    decreased_at = datetime(2019, 10, 13)
    increased_at = datetime(2019, 10, 14)
    expected_periods = [
        (-1, START, decreased_at, 0.0, None),
        (-1, decreased_at, increased_at, -2.0, 0.0),
        (-1, increased_at, None, 5.0, -2.0),
    ]
    assert to_multiset(
        reports.price_history(create_events_df(spark, rows).repartition(3))
    ) == to_multiset(
        expected_periods + [(n, START, None, 1.0, None) for n in range(others)]
    )

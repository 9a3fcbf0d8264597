"""Query plans for inputs too large to broadcast must produce the same results as plans for small inputs."""

import pytest

from daymill.calls import queries as calls
from daymill.music import queries as music
from daymill.operators.partners import top_partners
from daymill.plans import sizing
from daymill.session import scoped_settings
from daymill.shop import queries as shop
from daymill.skew import queries as skew
from daymill.sources.datasets import read_dataset
from tests.support import assert_same_rows, data_dir


def products_seen_by_the_same_users(spark, folder):
    return top_partners(
        read_dataset(spark, folder, "market_events"),
        "user_id",
        "product_id",
        3,
        small_group=10,
    )


@pytest.mark.parametrize(
    "query",
    [
        shop.product_recommendations,
        shop.session_purchase_model,
        products_seen_by_the_same_users,
        music.artist_collaboration_groups,
        skew.sample_join_counts,
        skew.listed_events_lookup,
        skew.skew_key_join,
        calls.calls_reconcile,
        calls.top_callers_per_slice,
    ],
)
def test_result_is_unchanged_without_broadcast_joins(spark, monkeypatch, query):
    expected = query(spark, data_dir("sf0.001")).collect()
    assert expected
    monkeypatch.setattr(sizing, "measured_bytes", lambda df: 10**15)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(query(spark, data_dir("sf0.001")).collect(), expected)

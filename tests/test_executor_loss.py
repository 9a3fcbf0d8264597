"""Multi-step jobs must complete with the same result despite repeated executor loss."""

import pytest

from daymill.music import queries as music
from daymill.shop import queries as shop
from daymill.skew import queries as skew
from tests.support import assert_same_rows, data_dir


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as happens when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        music.artist_influence_rank,
        music.artist_collaboration_groups,
        music.track_sound_clusters,
        shop.product_recommendations,
        skew.join_salted,
        skew.city_balanced_sample,
    ],
)
def test_query_recovers_from_executor_loss_after_each_checkpoint(
    spark, monkeypatch, query
):
    baseline_df = query(spark, data_dir("sf0.001"))
    expected = baseline_df.collect()
    original_checkpoint = type(baseline_df).checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    result_df = query(spark, data_dir("sf0.001"))
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result_df.collect(), expected)

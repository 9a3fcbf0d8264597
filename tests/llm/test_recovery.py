"""Multi-step operators must return the same rows after executor loss with broadcast joins disabled."""

import pytest
from pyspark.sql import DataFrameWriter

from daymill.llm import queries
from daymill.plans import sizing
from daymill.session import scoped_settings
from tests.support import to_multiset, data_dir
from tests.test_executor_loss import simulate_executor_loss

ALTERNATE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.source_mix,
        queries.url_verdicts,
        queries.language_model_scores,
    ],
)
def test_results_are_unchanged_by_executor_loss_after_each_step(
    spark, monkeypatch, query
):
    expected = to_multiset(query(spark, data_dir("sf0.001")))
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    monkeypatch.setattr(sizing, "measured_bytes", lambda df: 10**15)
    with scoped_settings(spark, ALTERNATE_CLUSTER_SETTINGS):
        result_df = query(spark, data_dir("sf0.001"))
        for _ in range(2):
            simulate_executor_loss(spark)
            assert to_multiset(result_df) == expected

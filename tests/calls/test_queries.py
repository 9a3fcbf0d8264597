import pytest

from daymill.calls import queries, sql
from daymill.plans.inspection import operators
from daymill.session import scoped_settings
from tests.support import data_dir


def test_top_callers_avoids_shuffle_on_call_count(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = operators(queries.top_callers_per_slice(spark, data_dir("sf0.001")))
    assert plan.count("Exchange") == plan.count("BroadcastHashJoin") == 1

import pytest

from daymill.frames import create_literal_df
from daymill.sources import change_log
from daymill.sources.change_log import ChangeLog
from daymill.sources.tables import drop_partition
from tests.support import to_multiset

SCHEMA = "key int, value string, present boolean"
INITIAL_BATCH = [(key, "old", True) for key in range(5000)]
CHANGE_BATCHES = [
    [(1, "new", True)],
    [(2, None, False)],
    [(None, "new", True)],
    [(1, None, True)],
]
EXPECTED_ROWS = [
    (0, "old"),
    (1, None),
    (None, "new"),
    *((key, "old") for key in range(3, 5000)),
]


@pytest.fixture
def log(spark, table):
    """Return a change log with every batch except the last, which triggers compaction when recorded."""
    log = ChangeLog(table, ["key"], "present")
    log.create_if_absent(create_literal_df(spark, [], SCHEMA))
    for batch_id, rows in enumerate([INITIAL_BATCH, *CHANGE_BATCHES[:-1]]):
        log.record(create_literal_df(spark, rows, SCHEMA), batch_id)
    return log


def test_compaction_merges_small_batches_and_skips_large_batch(spark, log):
    log.record(
        create_literal_df(spark, CHANGE_BATCHES[-1], SCHEMA), len(CHANGE_BATCHES)
    )
    assert to_multiset(spark.table(log.table)) == to_multiset(EXPECTED_ROWS)
    assert dict(spark.table(log.changes).groupBy("version").count().collect()) == {
        0: 5000,
        9: 3,
    }


def test_interrupted_compaction_leaves_table_consistent(spark, log, monkeypatch):
    def drop_partition_and_interrupt(*args):
        drop_partition(*args)
        raise KeyboardInterrupt

    last_batch_df = create_literal_df(spark, CHANGE_BATCHES[-1], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(change_log, "drop_partition", drop_partition_and_interrupt)
        log.record(last_batch_df, len(CHANGE_BATCHES))
    assert to_multiset(spark.table(log.table)) == to_multiset(EXPECTED_ROWS)
    log.record(last_batch_df, len(CHANGE_BATCHES))
    assert to_multiset(spark.table(log.table)) == to_multiset(EXPECTED_ROWS)

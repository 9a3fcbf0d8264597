from collections import Counter

import pytest

from daymill.frames import create_literal_df
from daymill.sources import compaction
from daymill.sources.tables import (
    append_rows,
    drop_partition,
    overwrite_partitions,
    relocate_partition,
)
from tests.support import to_multiset

SCHEMA = "value int, day string"
BATCH_ROWS = [(1, "busy")] * 100 + [(2, "a/b 50%"), (3, None)]
ALL_ROWS = [*BATCH_ROWS * 4, (4, "quiet")]


@pytest.fixture
def fragmented(spark, table):
    for rows in [BATCH_ROWS] * 4 + [[(4, "quiet")]]:
        append_rows(create_literal_df(spark, rows, SCHEMA), table, ["day"])
    return table


def count_files_per_day(spark, table):
    return Counter(
        row.day for row in compaction.data_files(spark.table(table), "day").collect()
    )


def test_compacts_only_fragmented_partitions_and_preserves_rows(spark, fragmented):
    rewrites = compaction.compact_table(spark, fragmented)
    assert {rewrite.value for rewrite in rewrites} == {"busy", "a/b 50%", None}
    assert set(count_files_per_day(spark, fragmented).values()) == {1}
    assert to_multiset(spark.table(fragmented)) == to_multiset(ALL_ROWS)
    assert compaction.compact_table(spark, fragmented) == []


def test_splits_large_partition_of_identical_rows_into_multiple_files(
    spark, fragmented
):
    compaction.compact_table(spark, fragmented, rows_per_file=150)
    assert count_files_per_day(spark, fragmented) == {
        "busy": 3,
        "a/b 50%": 1,
        None: 1,
        "quiet": 1,
    }
    assert to_multiset(spark.table(fragmented)) == to_multiset(ALL_ROWS)


def test_interrupted_compaction_resumes_without_data_loss(
    spark, fragmented, monkeypatch
):
    def relocate_partition_and_interrupt(*args):
        relocate_partition(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            compaction, "relocate_partition", relocate_partition_and_interrupt
        )
        compaction.compact_table(spark, fragmented)
    assert to_multiset(spark.table(fragmented)) == to_multiset(ALL_ROWS)
    assert len(compaction.compact_table(spark, fragmented)) == 2
    assert to_multiset(spark.table(fragmented)) == to_multiset(ALL_ROWS)


def test_compacted_table_supports_append_and_partition_overwrite(spark, fragmented):
    compaction.compact_table(spark, fragmented)
    append_rows(
        create_literal_df(spark, [(5, None), (7, "a/b 50%")], SCHEMA),
        fragmented,
        ["day"],
    )
    overwrite_partitions(
        create_literal_df(spark, [(6, "busy")], SCHEMA), fragmented, ["day"]
    )
    unchanged_rows = [row for row in ALL_ROWS if row[1] != "busy"]
    assert to_multiset(spark.table(fragmented)) == to_multiset(
        [*unchanged_rows, (5, None), (6, "busy"), (7, "a/b 50%")]
    )


@pytest.mark.parametrize("load", [append_rows, overwrite_partitions])
def test_reloading_dropped_partitions_does_not_restore_old_rows(
    spark, fragmented, load
):
    compaction.compact_table(spark, fragmented)
    new_rows = [(7, "busy"), (8, "a/b 50%"), (9, None)]
    for _, day in new_rows:
        drop_partition(spark, fragmented, {"day": day})
    load(create_literal_df(spark, new_rows, SCHEMA), fragmented, ["day"])
    assert to_multiset(spark.table(fragmented)) == to_multiset(
        [*new_rows, (4, "quiet")]
    )

from pathlib import Path

import pytest

from daymill.frames import create_literal_df
from daymill.sources import merging
from daymill.sources.tables import append_rows, drop_partition
from tests.support import to_multiset

SCHEMA = "key int, value string, day string"
KEYS, LAYOUT = ["key", "day"], ["day"]
INITIAL_ROWS = [
    (1, "old", "mon"),
    (2, "old", "mon"),
    (None, "old", "mon"),
    (1, "old", None),
    (1, "old", "tue"),
]


@pytest.fixture
def filled(spark, table):
    append_rows(create_literal_df(spark, INITIAL_ROWS, SCHEMA), table, LAYOUT)
    return table


def test_insert_absent_inserts_only_new_keys_without_duplicates(spark, filled):
    new_rows = [(3, "new", "mon"), (None, "new", "wed")]
    source_rows = [
        (1, "new", "mon"),
        (None, "new", "mon"),
        (1, "new", None),
        *new_rows,
        *new_rows,
    ]
    for _ in range(2):
        merging.insert_absent(
            create_literal_df(spark, source_rows, SCHEMA), filled, KEYS, LAYOUT
        )
        assert to_multiset(spark.table(filled)) == to_multiset(INITIAL_ROWS + new_rows)


def test_upsert_replaces_rows_by_key_and_removes_staging_data(spark, filled):
    changes = [
        (2, "new", "mon"),
        (None, "new", "mon"),
        (1, "new", None),
        (9, "new", "wed"),
    ]
    unaffected_files = {
        file for file in spark.table(filled).inputFiles() if "day=tue" in file
    }
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_staging_dirs = set(checkpoint_dir.glob("*/rewrite_*"))
    merging.upsert(create_literal_df(spark, changes, SCHEMA), filled, KEYS, LAYOUT)
    assert to_multiset(spark.table(filled)) == to_multiset(
        [(1, "old", "mon"), (1, "old", "tue"), *changes]
    )
    assert unaffected_files < set(spark.table(filled).inputFiles())
    assert set(checkpoint_dir.glob("*/rewrite_*")) == existing_staging_dirs


def test_next_upsert_recovers_upsert_interrupted_after_partition_drop(
    spark, filled, monkeypatch
):
    def drop_partition_and_interrupt(*_):
        drop_partition(spark, filled, {"day": "mon"})
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(merging, "overwrite_partitions", drop_partition_and_interrupt)
        merging.upsert(
            create_literal_df(spark, [(1, "new", "mon")], SCHEMA), filled, KEYS, LAYOUT
        )
    merging.upsert(
        create_literal_df(spark, [(2, "newer", "mon")], SCHEMA), filled, KEYS, LAYOUT
    )
    assert to_multiset(spark.table(filled)) == to_multiset(
        [(1, "new", "mon"), (2, "newer", "mon"), *INITIAL_ROWS[2:]]
    )

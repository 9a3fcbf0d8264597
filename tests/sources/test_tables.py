from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymill.frames import create_literal_df
from daymill.plans.inspection import operators
from daymill.sources import tables
from daymill.sources.profiling import list_tables, profile_database
from daymill.workspace import unique_name
from tests.support import to_multiset, inject_task_failure

DAY_1, DAY_2 = date(2020, 1, 1), date(2020, 1, 2)
INITIAL_ROWS = [(1, DAY_1), (2, DAY_2), (3, None)]


def days(spark, rows):
    return create_literal_df(spark, rows, "value int, day date")


@pytest.fixture
def filled(spark, table):
    tables.replace_table(days(spark, INITIAL_ROWS), table, ["day"])
    return table


def test_write_creates_missing_database(spark):
    table = f"{unique_name('fresh')}.subject"
    tables.append_rows(days(spark, INITIAL_ROWS), table)
    assert to_multiset(spark.table(table)) == to_multiset(INITIAL_ROWS)


def test_replace_table_removes_old_partitions_and_columns(spark, filled):
    tables.replace_table(
        create_literal_df(spark, [("x", DAY_2)], "label string, day date"),
        filled,
        ["day"],
    )
    assert to_multiset(spark.table(filled)) == to_multiset([("x", DAY_2)])
    assert to_multiset(tables.get_distinct_values(spark, filled, "day")) == to_multiset(
        [(DAY_2,)]
    )


def test_replace_table_can_read_from_target_table(spark, filled):
    tables.replace_table(spark.table(filled).filter("value > 1"), filled, ["day"])
    assert to_multiset(spark.table(filled)) == to_multiset(INITIAL_ROWS[1:])


def test_append_matches_columns_by_name(spark, filled):
    tables.append_rows(
        days(spark, [(1, DAY_1)]).select("day", "value"), filled, ["day"]
    )
    assert to_multiset(spark.table(filled)) == to_multiset([*INITIAL_ROWS, (1, DAY_1)])


def test_overwrite_replaces_only_partitions_in_input(spark, filled):
    unaffected_files = {
        file for file in spark.table(filled).inputFiles() if str(DAY_1) in file
    }
    tables.overwrite_partitions(days(spark, [(20, DAY_2), (30, None)]), filled, ["day"])
    assert to_multiset(spark.table(filled)) == to_multiset(
        [(1, DAY_1), (20, DAY_2), (30, None)]
    )
    assert unaffected_files < set(spark.table(filled).inputFiles())


def test_overwrite_with_empty_input_is_noop(spark, filled):
    tables.overwrite_partitions(days(spark, []), filled, ["day"])
    assert to_multiset(spark.table(filled)) == to_multiset(INITIAL_ROWS)


@pytest.mark.parametrize(
    "write", [tables.append_rows, tables.overwrite_partitions, tables.replace_table]
)
def test_failed_write_leaves_table_unchanged(spark, database, filled, write):
    with pytest.raises(Exception, match="stopped on purpose"):
        write(inject_task_failure(days(spark, [(20, DAY_2)]), "value"), filled, ["day"])
    assert to_multiset(spark.table(filled)) == to_multiset(INITIAL_ROWS)
    assert [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ] == ["subject"]


def test_write_rejects_partitioning_or_schema_mismatch(spark, table):
    tables.replace_table(days(spark, INITIAL_ROWS), table)
    with pytest.raises(ValueError, match="not partitioned"):
        tables.overwrite_partitions(days(spark, INITIAL_ROWS[:1]), table, ["day"])
    with pytest.raises(ValueError, match="has the columns"):
        tables.append_rows(
            days(spark, INITIAL_ROWS).withColumn("extra", F.lit(1)), table
        )


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    skewed_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS value", "id > 9 AS hot"
    )
    tables.replace_table(skewed_df, table, ["hot"])
    assert sum("hot=true" in file for file in spark.table(table).inputFiles()) >= 4


def test_drop_partition_handles_null_and_missing_partitions(spark, filled):
    for day in (DAY_1, DAY_1, None):
        tables.drop_partition(spark, filled, {"day": day})
    assert to_multiset(spark.table(filled)) == to_multiset([(2, DAY_2)])


def test_partition_values_with_special_characters_are_read_from_catalog(spark, table):
    names = ["a/b", "a=b", "50%", "it's", "a+b c", "{x}", None]
    tables.replace_table(
        create_literal_df(spark, enumerate(names), "value int, name string"),
        table,
        ["name"],
    )
    tables.drop_partition(spark, table, {"name": "it's"})
    values_df = tables.get_distinct_values(spark, table, "name")
    assert operators(values_df) == ["LocalTableScan"]
    assert {name for (name,) in values_df.collect()} == set(names) - {"it's"}


def test_register_parquet_supports_partitioned_dataset(spark, table, tmp_path):
    days(spark, INITIAL_ROWS).write.partitionBy("day").parquet(
        str(tmp_path / "days.parquet")
    )
    tables.register_parquet(spark, str(tmp_path / "days.parquet"), table)
    assert to_multiset(spark.table(table)) == to_multiset(INITIAL_ROWS)


def test_list_tables_filters_by_database(spark, database, filled):
    assert (
        to_multiset(list_tables(spark, database))
        == to_multiset([(database, "subject")])
        <= to_multiset(list_tables(spark))
    )


def test_profile_database_skips_views_and_records_statistics(spark, database, filled):
    tables.replace_table(days(spark, []), f"{database}.blank")
    spark.sql(f"CREATE VIEW {database}.a_view AS SELECT 1 AS one")
    profile = {
        row.table_name: row for row in profile_database(spark, database).collect()
    }
    assert {name: row.row_count for name, row in profile.items()} == {
        "subject": 3,
        "blank": 0,
    }
    assert profile["subject"].table_schema == "value:int,day:date"
    assert profile["subject"].size_bytes > 0
    catalog_stats = tables.describe_table(spark, filled)["statistics"]
    assert catalog_stats == {
        "num_rows": 3,
        "size_in_bytes": profile["subject"].size_bytes,
    }

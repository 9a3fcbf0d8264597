"""Helpers and retry-safe writers for Parquet tables in the session catalog.

Every writer creates the database and table if missing, and matches columns by name. A table is registered in
the catalog before its first file is written, so a failed run never leaves an orphaned directory that blocks
the next run. Each table is assumed to have one writer at a time.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymill.filesystem import list_nested_folders, qualify_path
from daymill.frames import create_literal_df
from daymill.functions.predicates import isin_null_safe
from daymill.plans.sizing import spread_for_writing
from daymill.workspace import unique_name

Partition = Mapping[str, object]

# The catalog's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Dynamic partition overwrite is set per statement, not on the session, where another thread could reset it to
# the default static mode, which truncates the whole table.
_APPEND_SQL = "INSERT INTO IDENTIFIER(:table) BY NAME SELECT * FROM {rows}"
_OVERWRITE_SQL = "INSERT OVERWRITE IDENTIFIER(:table) WITH (partitionOverwriteMode 'dynamic') BY NAME SELECT * FROM {rows}"


def quoted(column: str) -> str:
    """Quote a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def quoted_table(table: str) -> str:
    """Quote each part of a qualified table name such as ``shop.events``."""
    return ".".join(map(quoted, table.split(".")))


def ensure_database_for_table(spark: SparkSession, table: str) -> None:
    """Create the database of a qualified table name such as ``shop.events`` if it does not exist."""
    if database := table.rpartition(".")[0]:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
            {"database": database},
        )


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an empty table and its database if they do not exist."""
    ensure_database_for_table(spark, table)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({columns_ddl}) USING parquet {partition_clause}",
        {"table": table},
    )


def ensure_view(
    spark: SparkSession, view: str, columns: Sequence[str], from_clause: str
) -> None:
    """Create a view of ``columns`` if it does not exist. ``from_clause`` is the SQL that follows ``FROM``."""
    select_list = ", ".join(map(quoted, columns))
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {quoted_table(view)} AS SELECT {select_list} FROM {from_clause}"
    )


def describe_table(spark: SparkSession, table: str) -> dict:
    """Return the table's catalog metadata, including ``columns``, ``location`` and ``statistics``."""
    return json.loads(
        spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
        ).first()[0]
    )


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the table's partition columns, or an empty list for an unpartitioned table or a view."""
    return describe_table(spark, table).get("partition_columns", [])


def register_parquet(spark: SparkSession, path: str, table: str) -> None:
    """Register existing Parquet files as an external table without copying them."""
    ensure_database_for_table(spark, table)
    spark.catalog.createTable(table, qualify_path(spark, path), "parquet")
    if partition_columns(spark, table):
        spark.catalog.recoverPartitions(table)


def _list_partitions(spark: SparkSession, table: str) -> list[str]:
    return [
        path
        for (path,) in spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:table)", {"table": table}
        ).collect()
    ]


def _parse_partition_values(path: str) -> tuple[str | None, ...]:
    """Parse the string values from a partition path such as ``date=2024-02-01/region=MSK``."""
    raw_values = (part.partition("=")[2] for part in path.split("/"))
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in raw_values
    )


def _avoid_stale_partition_folders(
    rows: DataFrame, table: str, partition_by: Sequence[str], location: str
) -> None:
    """Assign a new location to each partition that ``rows`` would create in an existing directory.

    Stale directories are left by partitions that were compacted and then dropped, or by interrupted appends. Spark
    would append to them, making their orphaned files visible in the table.
    """
    spark = rows.sparkSession
    on_disk = set(
        map(
            _parse_partition_values,
            list_nested_folders(spark, location, [f"{name}=" for name in partition_by]),
        )
    )
    if not on_disk or not (
        orphaned := on_disk
        - set(map(_parse_partition_values, _list_partitions(spark, table)))
    ):
        return
    partitions_df = rows.select(
        *(F.nullif(F.col(name).cast("string"), F.lit("")) for name in partition_by)
    ).distinct()
    for values in orphaned.intersection(map(tuple, partitions_df.collect())):
        partition = dict(zip(partition_by, values, strict=True))
        new_location = f"{location}/{unique_name('reloaded')}"
        _alter_partition(
            spark, table, partition, "ADD {} LOCATION :folder", folder=new_location
        )


def _insert(
    rows: DataFrame, table: str, partition_by: Sequence[str], statement: str
) -> None:
    spark = rows.sparkSession
    ensure_table(spark, table, rows.schema, partition_by)
    metadata = describe_table(spark, table)
    columns = [column["name"] for column in metadata["columns"]]
    if metadata.get("partition_columns", []) != list(partition_by):
        raise ValueError(f"{table} is not partitioned by {list(partition_by)}")
    if set(columns) != set(rows.columns):
        raise ValueError(
            f"{table} has the columns {columns}, but the rows have {rows.columns}"
        )
    if partition_by and statement == _APPEND_SQL:
        _avoid_stale_partition_folders(rows, table, partition_by, metadata["location"])
    with spread_for_writing(rows, partition_by) as repartitioned_df:
        spark.sql(statement, {"table": table}, rows=repartitioned_df)


def append_rows(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``rows`` to the table."""
    _insert(rows, table, partition_by, _APPEND_SQL)


def replace_table(
    rows: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> None:
    """Replace the table with ``rows``, regardless of its previous schema and partitioning.

    An existing table stays readable until its replacement is fully written, and is preserved if the write fails.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        append_rows(rows, table, partition_by)
        return
    table_names = {"table": table, "successor": unique_name(table)}
    try:
        append_rows(rows, table_names["successor"], partition_by)
    except BaseException:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:successor)", table_names)
        raise
    spark.sql("DROP TABLE IDENTIFIER(:table)", table_names)
    spark.sql(
        "ALTER TABLE IDENTIFIER(:successor) RENAME TO IDENTIFIER(:table)", table_names
    )


def overwrite_partitions(
    rows: DataFrame, table: str, partition_by: Sequence[str]
) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others untouched.

    New files are committed only after all have been written, and a new partition becomes visible only after
    that. Partitions absent from ``rows`` are not cleared; use :func:`drop_partition` to remove them.
    """
    _insert(rows, table, partition_by, _OVERWRITE_SQL)


def _alter_partition(
    spark: SparkSession,
    table: str,
    partition: Partition,
    action: str,
    **sql_params: str,
) -> None:
    """Run ``ALTER TABLE``, substituting the ``PARTITION`` clause for ``{}`` in ``action``."""
    values = {
        f"value{i}": None if value is None else str(value)
        for i, value in enumerate(partition.values())
    }
    partition_spec = ", ".join(
        f"{quoted(column)} = :{param}"
        for column, param in zip(partition, values, strict=True)
    )
    statement = f"ALTER TABLE IDENTIFIER(:table) {action.format(f'PARTITION ({partition_spec})')}"
    spark.sql(statement, {"table": table, **values, **sql_params})


def drop_partition(spark: SparkSession, table: str, partition: Partition) -> None:
    """Drop a partition such as ``{"event_date": day}`` if it exists."""
    _alter_partition(spark, table, partition, "DROP IF EXISTS {}")


def relocate_partition(
    spark: SparkSession, table: str, partition: Partition, location: str
) -> None:
    """Set a partition's location in the catalog. No files are moved or deleted."""
    _alter_partition(
        spark, table, partition, "{} SET LOCATION :folder", folder=location
    )


def get_distinct_values(spark: SparkSession, table: str, column: str) -> DataFrame:
    """Return a column's distinct values. Partition values come from catalog metadata, without scanning files."""
    values_df = spark.table(table).select(column)
    partition_cols = partition_columns(spark, table)
    paths = _list_partitions(spark, table) if column in partition_cols else []
    if not paths:
        # This also covers streaming sink tables, whose partitions are not listed in the catalog.
        return values_df.distinct()
    value_rows = zip(
        {_parse_partition_values(path)[partition_cols.index(column)] for path in paths}
    )
    return create_literal_df(spark, value_rows, "text string").select(
        F.col("text").cast(values_df.schema[0].dataType).alias(column)
    )


def build_partition_filter(rows: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a pruning predicate that matches at least the partitions in ``rows``. Triggers one Spark job."""
    if not partition_by:
        return F.lit(True)
    affected_partitions = rows.select(*partition_by).distinct().collect()
    return reduce(
        and_,
        (
            isin_null_safe(column, {row[column] for row in affected_partitions})
            for column in partition_by
        ),
    )

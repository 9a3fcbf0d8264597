"""List catalog tables and profile their schemas and sizes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from daymill.frames import create_literal_df
from daymill.sources.tables import describe_table


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Return the ``database`` and ``table_name`` of each table and view in one database, or in all by default."""
    databases = (
        [database]
        if database
        else [name for (name,) in spark.sql("SHOW DATABASES").collect()]
    )
    listing_dfs = (
        spark.sql("SHOW TABLES IN IDENTIFIER(:database)", {"database": name})
        for name in databases
    )
    tables_df = reduce(DataFrame.union, listing_dfs).filter("NOT isTemporary")
    return tables_df.selectExpr("namespace AS database", "tableName AS table_name")


def _get_table_stats(spark: SparkSession, table: str) -> tuple[int, int, str]:
    spark.sql("ANALYZE TABLE IDENTIFIER(:table) COMPUTE STATISTICS", {"table": table})
    statistics = describe_table(spark, table)["statistics"]
    schema = ",".join(
        f"{column}:{sql_type}" for column, sql_type in spark.table(table).dtypes
    )
    return statistics["num_rows"], statistics["size_in_bytes"], schema


def profile_database(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per table with its ``row_count``, ``size_bytes`` and ``table_schema``.

    The statistics are also saved to the catalog, where Spark uses them to plan joins. Views are excluded.
    """
    tables = {
        name: f"{database}.{name}" for _, name in list_tables(spark, database).collect()
    }
    base_tables = {
        name: table
        for name, table in tables.items()
        if describe_table(spark, table)["type"] != "VIEW"
    }
    profiles = [
        (name, *_get_table_stats(spark, table)) for name, table in base_tables.items()
    ]
    return create_literal_df(
        spark,
        profiles,
        "table_name string, row_count bigint, size_bytes bigint, table_schema string",
    )

"""Helpers for creating small DataFrames, such as lists of settings or catalog entries and date or hour series."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daymill.functions.times import add_hours, timestamp_ntz_literal


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows and a DDL schema.

    The rows are passed as an Arrow table, so Spark knows their size and needs no Python worker to read them.
    """
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], struct_type.names),
        struct_type,
    )


def date_series(
    spark: SparkSession, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    """Return one row per date from ``start_date`` to ``end_date``, inclusive."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(output_col)
    )


def hour_series(
    spark: SparkSession, start: datetime, end: datetime, output_col: str
) -> DataFrame:
    """Return one row per full hour from ``start`` (inclusive) to ``end`` (exclusive)."""
    hours = spark.range((end - start) // timedelta(hours=1), numPartitions=1)
    return hours.select(
        add_hours(timestamp_ntz_literal(start), F.col("id")).alias(output_col)
    )

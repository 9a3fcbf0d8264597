"""Prevent Spark from evaluating an expensive expression multiple times per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, however many downstream filters reference them.

    Predicate pushdown through ``withColumns`` inlines a column's expression at every reference. Spark cannot
    push a filter below the generator that produces its input, so the columns come from a single-row generator.
    """
    return df.select("*", F.stack(F.lit(1), *columns.values()).alias(*columns))

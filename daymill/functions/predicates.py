"""Null-safe predicates."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def isin_null_safe(column: str, values: Collection) -> Column:
    """Build an ``isin`` predicate in which ``None`` matches nulls. Partition pruning still applies."""
    matches_non_null = F.col(column).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | F.col(column).isNull()
        if None in values
        else matches_non_null
    )

"""Explode operators that split large expansions of a single row across tasks to avoid skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.session import shuffle_partitions


def _explode_blocks(df: DataFrame, length: Column, block_size: int) -> DataFrame:
    """Explode each row into one row per block, with its offset in ``_start``. Only multi-block rows are shuffled."""
    single_block = df.filter(length.between(1, block_size)).withColumn(
        "_start", F.lit(0)
    )
    multi_block = df.filter(length > block_size).withColumn(
        "_start", F.explode(F.sequence(F.lit(0), length - 1, F.lit(block_size)))
    )
    return single_block.unionByName(
        multi_block.repartition(shuffle_partitions(df.sparkSession))
    )


def explode_range(
    df: DataFrame,
    start: Column,
    length: Column,
    output_column: str,
    block_size: int = 10_000,
) -> DataFrame:
    """Explode each row into ``length`` rows, with consecutive integers from ``start`` in ``output_column``."""
    block_end = F.least(F.col("_start") + block_size, length)
    numbers = F.sequence(start + F.col("_start"), start + block_end - 1)
    return (
        _explode_blocks(df, length, block_size)
        .withColumn(output_column, F.explode(numbers))
        .drop("_start")
    )


def explode_pairs(
    df: DataFrame, array_column: str, lower: str, higher: str, block_size: int = 100
) -> DataFrame:
    """Replace ``array_column``, which must have no duplicates, with one row per unordered pair of its elements.

    Use this when the elements are in a single row's array and the pairs themselves are the output. To rank
    co-occurring values within groups of rows, use :func:`daymill.operators.partners.top_partners`.
    """
    blocks = _explode_blocks(
        df.filter(F.size(array_column) > 1), F.size(array_column), block_size
    )
    return (
        blocks.withColumn(
            lower, F.explode(F.slice(array_column, F.col("_start") + 1, block_size))
        )
        .withColumn(higher, F.explode(array_column))
        .filter(F.col(lower) < F.col(higher))
        .drop(array_column, "_start")
    )

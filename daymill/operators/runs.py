"""Find runs of consecutive years, days or other discrete steps (gaps and islands)."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymill.functions.arrays import longest_run


class StreakMethod(StrEnum):
    """Strategies for finding the longest run. All return the same result."""

    ROW_NUMBER = "row_number"
    """Group by step minus row number, which is constant within a run. Uses one window and holds no group in memory."""

    LAG = "lag"
    """Flag each non-consecutive step as the start of a run, then assign run ids with a running sum."""

    ARRAY = "array"
    """Collect each group's steps into an array. Needs no sort; best when groups have few steps."""


def _distinct_steps(df: DataFrame, by: Sequence[str], step_column: str) -> DataFrame:
    # Duplicates are dropped before the shuffle, so group size is bounded by the time range rather than the row count.
    return df.filter(F.col(step_column).isNotNull()).select(*by, step_column).distinct()


def consecutive_runs(df: DataFrame, by: Sequence[str], step_column: str) -> DataFrame:
    """Return one row per group and maximal run of consecutive steps, with ``first``, ``last`` and ``length``.

    ``step_column`` must be an integer or date column. Duplicate steps count once and null steps are ignored.
    """
    run_id = F.col(step_column) - F.row_number().over(
        Window.partitionBy(*by).orderBy(step_column)
    )
    return (
        _distinct_steps(df, by, step_column)
        .withColumn("_run", run_id)
        .groupBy(*by, "_run")
        .agg(
            F.min(step_column).alias("first"),
            F.max(step_column).alias("last"),
            F.count("*").alias("length"),
        )
        .drop("_run")
    )


def _run_lengths_by_lag(
    df: DataFrame, by: Sequence[str], step_column: str
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(step_column)
    is_run_start = ~F.lag(step_column).over(window).eqNullSafe(F.col(step_column) - 1)
    run_id = F.sum(is_run_start.cast("int")).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs = _distinct_steps(df, by, step_column).withColumn("_run", run_id)
    return runs.groupBy(*by, "_run").agg(F.count("*").alias("length"))


def longest_streaks(
    df: DataFrame,
    by: Sequence[str],
    step_column: str,
    method: StreakMethod = StreakMethod.ROW_NUMBER,
) -> DataFrame:
    """Return each group's ``longest_streak`` in the integer ``step_column``, omitting groups with only null steps."""
    match StreakMethod(method):
        case StreakMethod.ARRAY:
            streak = longest_run(F.collect_set(step_column)).cast("bigint")
            return (
                df.filter(F.col(step_column).isNotNull())
                .groupBy(*by)
                .agg(streak.alias("longest_streak"))
            )
        case StreakMethod.LAG:
            runs = _run_lengths_by_lag(df, by, step_column)
        case StreakMethod.ROW_NUMBER:
            runs = consecutive_runs(df, by, step_column)
    return runs.groupBy(*by).agg(F.max("length").alias("longest_streak"))

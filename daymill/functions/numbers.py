"""Numeric functions that are not built into Spark."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` to the given bounds. ``value`` must not be null."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def _from_millionths(millionths: Column) -> Column:
    return (millionths * F.lit(Decimal("0.000001"))).cast("decimal(19, 6)")


def exact_mean(value: Column) -> Column:
    """Aggregate function: return the mean of doubles to 20 decimal places, using their printed decimal values.

    Floating-point sums depend on partitioning, which can shift a mean such as 0.125 enough to affect rounding to
    two places or tie detection. Decimal sums are exact but six times slower, so whole millionths are summed as
    integers, and only values with more decimal places are cast to decimal to compute the residual. Magnitudes of
    a million or more could overflow the integer sum and are summed as decimals. The sum must stay below 1e18.
    """
    is_small = F.abs(value) < 1e6
    millionths = F.when(is_small, F.rint(value * 1e6).cast("bigint"))
    residual = F.when(
        millionths / 1e6 != value,
        value.cast("decimal(31, 18)") - _from_millionths(millionths),
    )
    total = _from_millionths(F.sum(millionths)) + F.zeroifnull(
        F.sum(residual.cast("double"))
    ).cast("decimal(31, 18)")
    large_value_sum = F.sum(F.when(~is_small, value.cast("decimal(28, 10)"))).cast(
        "decimal(28, 10)"
    )
    total = F.zeroifnull(total) + F.zeroifnull(large_value_sum)
    return F.try_divide(
        total.cast("decimal(38, 20)"), F.count(value).cast("decimal(15, 0)")
    )


def fixed_point_mean(value: Column, scale: int) -> Column:
    """Aggregate function: a faster :func:`exact_mean` for values known to have at most ``scale`` decimal places."""
    scaled_sum = F.sum(F.rint(value * 10**scale).cast("bigint"))
    return F.try_divide(
        scaled_sum.cast("decimal(18, 0)"),
        (F.count(value) * 10**scale).cast("decimal(19, 0)"),
    )

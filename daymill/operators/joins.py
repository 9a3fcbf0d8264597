"""Equi-joins with size-checked broadcasts and salting for hot keys."""

import logging
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymill.operators.salting import Salts, explode_salts, find_salts, assign_salt
from daymill.operators.sampling import with_random_key
from daymill.operators.screening import apply_bloom_filter
from daymill.plans.sizing import BROADCAST_LIMIT_BYTES, fits_broadcast

log = logging.getLogger(__name__)

FORCED_BROADCAST_LIMIT_BYTES = 512 * 1024 * 1024


class JoinStrategy(StrEnum):
    """Physical join strategy. All values except ``AUTO`` are Spark join hints."""

    AUTO = "auto"
    BROADCAST = "broadcast"
    MERGE = "merge"
    SHUFFLE_HASH = "shuffle_hash"


def resolve_join_strategy(
    smaller: DataFrame, strategy: JoinStrategy, limit_bytes: int | None = None
) -> JoinStrategy:
    """Resolve the requested strategy for the ``smaller`` side of a join. Never returns ``AUTO``.

    ``AUTO`` broadcasts up to 64 MiB and ``BROADCAST`` up to 512 MiB, unless overridden by ``limit_bytes``.
    Above the limit, both fall back to a sort-merge join to avoid running out of memory.
    """
    strategy = JoinStrategy(strategy)
    limits = {
        JoinStrategy.AUTO: BROADCAST_LIMIT_BYTES,
        JoinStrategy.BROADCAST: FORCED_BROADCAST_LIMIT_BYTES,
    }
    if strategy not in limits:
        return strategy
    if fits_broadcast(
        smaller, limits[strategy] if limit_bytes is None else limit_bytes
    ):
        return JoinStrategy.BROADCAST
    if strategy is JoinStrategy.BROADCAST:
        log.warning("The side is too large to broadcast; using a sort-merge join")
    return JoinStrategy.MERGE


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on identically named columns using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_salts: Salts,
    right_salts: Salts,
    how: str = "inner",
) -> DataFrame:
    """Perform a shuffle join, spreading each side's hot keys over their specified number of salts.

    Each row with a hot key is assigned one salt, and matching rows on the other side are replicated for every
    salt, so each pair is still joined exactly once. The result does not depend on which keys are salted.

    Left, semi and anti joins must not replicate left rows, so they only support salting the left side's hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_salts and how != "inner"
    ):
        raise ValueError(f"These keys cannot be salted in a {how} join")

    def add_salt(df: DataFrame, salts: Salts, column: str) -> DataFrame:
        return (
            with_random_key(df, column).withColumn(
                column, assign_salt(key, salts, F.col(column))
            )
            if salts
            else df
        )

    def replicate(df: DataFrame, salts: Salts, column: str) -> DataFrame:
        return df.withColumn(column, explode_salts(key, salts)) if salts else df

    left = replicate(
        add_salt(left, left_salts, "_left_salt"), right_salts, "_right_salt"
    )
    right = replicate(
        add_salt(right, right_salts, "_right_salt"), left_salts, "_left_salt"
    )
    salt_columns = [
        column for column in ("_left_salt", "_right_salt") if column in left.columns
    ]
    return left.join(right.hint("merge"), [key, *salt_columns], how).drop(*salt_columns)


def skew_safe_join(
    larger: DataFrame,
    smaller: DataFrame,
    key: str,
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
    few_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending all rows of a hot key to one task.

    If ``smaller`` fits within ``limit_bytes``, it is broadcast to avoid a shuffle. Otherwise hot keys are detected
    with sketches and salted. Both inputs may be scanned more than once, so checkpoint expensive ones first.

    For inner joins, ``few_match`` applies a Bloom filter to prune unmatched rows from ``larger`` before the
    shuffle. For other join types, ``smaller`` should have few rows per key, since it cannot be salted.
    """
    if fits_broadcast(smaller, limit_bytes):
        return larger.join(F.broadcast(smaller), key, how)
    if how != "inner":
        return salted_join(larger, smaller, key, find_salts(larger, key), {}, how)
    if few_match:
        larger = apply_bloom_filter(larger, smaller, [key])
    return salted_join(
        larger, smaller, key, find_salts(larger, key), find_salts(smaller, key)
    )

"""Recommend unseen products that a user is likely to view next.

A product's score is the user's affinity for its category times its share of that category's popularity, measured
in distinct users per product. Affinity is smoothed with a global prior, so new users get the most popular products.

Candidate generation avoids a user-product cross join. Products are ranked by popularity within *segments* (the
``shelf`` column): one per category plus a global one. If a user has seen ``s`` products in a segment, its top ``n``
unseen products are among the first ``s + n``. The candidates therefore contain the exact top ``n``, and their
number grows only with the user's history.
"""

from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.operators.expansion import explode_range
from daymill.operators.joins import skew_safe_join
from daymill.operators.ranking import number_rows, top_n_per_group
from daymill.operators.salting import find_salts, assign_salt
from daymill.plans.sizing import task_count
from daymill.session import scoped_settings
from daymill.shop.events import before
from daymill.workspace import checkpoint

# Weight of the global popularity prior, as a pseudo-count of products in the user's history.
PRIOR_PRODUCTS = 10.0

GLOBAL_SEGMENT = "all"

ROWS_PER_TASK = 500_000


def _size_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that sets enough shuffle partitions for ``rows`` rows.

    AQE would coalesce partitions by compressed size, but these narrow rows are many times larger in memory.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(task_count(spark, rows, 1, ROWS_PER_TASK)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return scoped_settings(spark, settings)


def _explode_product_segments() -> Column:
    return F.explode(
        F.array_compact(
            F.array(F.lit(GLOBAL_SEGMENT), F.col("category_id").cast("string"))
        )
    ).alias("shelf")


def _get_product_stats(
    training_events: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return each product's distinct user count (``audience``) and most frequent category."""
    category_counts = (
        training_events.filter(F.col("category_id").isNotNull())
        .groupBy("product_id", "category_id")
        .count()
    )
    primary_categories = top_n_per_group(
        category_counts, ["product_id"], [F.desc("count"), "category_id"], 1
    )
    user_counts = interactions.groupBy("product_id").agg(F.count("*").alias("audience"))
    return user_counts.join(
        primary_categories.select("product_id", "category_id"), "product_id", "left"
    )


def _count_seen_per_segment(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Count the products ``seen`` per user and segment."""
    return (
        skew_safe_join(interactions, products.drop("audience"), "product_id")
        .select("user_id", _explode_product_segments())
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("seen"))
    )


def _score_candidates(seen_counts: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Generate and score candidate products per user. A product selected from two segments appears twice."""
    product_segments = products.select(
        _explode_product_segments(), "product_id", "audience"
    )
    ranked_products = number_rows(
        product_segments, ["shelf", F.desc("audience"), "product_id"], "slot"
    )
    segment_stats = checkpoint(
        ranked_products.groupBy("shelf").agg(
            F.min("slot").alias("first_slot"),
            F.count("*").alias("width"),
            F.sum("audience").alias("shelf_audience"),
        )
    )
    # Prune to the ranks any user needs: these are usually small enough to broadcast even if the catalogue is not.
    rank_limits = seen_counts.groupBy("shelf").agg((F.max("seen") + n).alias("depth"))
    candidate_pool = checkpoint(
        skew_safe_join(
            ranked_products,
            checkpoint(segment_stats.join(rank_limits, "shelf")),
            "shelf",
        )
        .filter(F.col("slot") < F.col("first_slot") + F.col("depth"))
        .select("slot", "product_id", "audience")
    )

    total_interactions = segment_stats.agg(F.max("shelf_audience")).first()[0] or 1
    user_affinity = F.when(
        F.col("shelf") != GLOBAL_SEGMENT, F.col("seen") / F.col("shelf_audience")
    ).otherwise(0.0)
    rank_ranges = skew_safe_join(seen_counts, segment_stats, "shelf").select(
        "user_id",
        "first_slot",
        F.least(F.col("seen") + n, "width").alias("reach"),
        (user_affinity + PRIOR_PRODUCTS / total_interactions).alias("interest"),
    )
    candidate_ranks = explode_range(
        rank_ranges, F.col("first_slot"), F.col("reach"), "slot"
    ).select("user_id", "slot", "interest")
    return skew_safe_join(candidate_ranks, candidate_pool, "slot").select(
        "user_id", "product_id", (F.col("interest") * F.col("audience")).alias("score")
    )


def _top_n_unseen(candidates: DataFrame, interactions: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unseen candidates with their ``rank``."""
    # Partition by user so each task emits only n rows per user. Salt users with very large histories to limit skew.
    salt = assign_salt(
        "user_id", find_salts(interactions, "user_id"), F.xxhash64("product_id")
    )
    # Union in seen products with a null score, so one aggregation excludes them and deduplicates the candidates.
    unseen = (
        candidates.unionByName(interactions, allowMissingColumns=True)
        .withColumn("part", salt)
        .repartition("user_id", "part")
        .groupBy("user_id", "part", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.every(F.col("score").isNotNull()).alias("unseen"),
        )
        .filter("unseen")
    )
    recommendations = top_n_per_group(
        unseen, ["user_id"], [F.desc("score"), "product_id"], n
    )
    return recommendations.select("user_id", "rank", "product_id")


def recommend_products(events: DataFrame, cutoff: datetime, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` unseen products with their ``rank``, based on events before ``cutoff``.

    A user gets fewer than ``n`` only if too few unseen products remain. The result is deterministic.
    """
    spark = events.sparkSession
    training_events = before(events, cutoff).filter(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    with _size_shuffle_partitions(spark, training_events.count()):
        interactions = checkpoint(
            training_events.select("user_id", "product_id").distinct()
        )
        products = checkpoint(_get_product_stats(training_events, interactions))
        seen_counts = checkpoint(_count_seen_per_segment(interactions, products))
    max_candidates = seen_counts.agg(F.sum(F.col("seen") + n)).first()[0] or 0
    with _size_shuffle_partitions(spark, max_candidates):
        return checkpoint(
            _top_n_unseen(_score_candidates(seen_counts, products, n), interactions, n)
        )

"""Algorithms on undirected graphs, represented as edge lists with endpoints in columns ``a`` and ``b``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymill.operators.salting import (
    Salts,
    explode_salts,
    hot_key_threshold,
    assign_salt,
    allocate_salts,
)
from daymill.plans.sizing import fits_broadcast, task_count
from daymill.session import scoped_settings
from daymill.workspace import cached, checkpoint

_ITERATIONS_PER_CHECKPOINT = 5
_EDGES_PER_TASK = 10_000, 5_000_000


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_representatives(edges: DataFrame) -> DataFrame:
    """Pick each node's representative: the node with the lowest hash among itself and its neighbours."""

    def sort_key(node_column: str) -> Column:
        return F.struct(
            F.xxhash64(node_column).alias("order"), F.col(node_column).alias("node")
        )

    min_key = F.least(sort_key("node"), F.min(sort_key("neighbour")))
    return (
        _to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(min_key["node"].alias("leader"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, representatives: DataFrame, strategy: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives, leaving unmatched nodes unchanged."""
    lookup = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_leader")
    ).hint(strategy)
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` with its connected ``component``, identified by one of the component's nodes.

    Each iteration contracts nodes into random neighbours, so the graph shrinks geometrically: even a long path
    takes few iterations, and the total cost is a small multiple of the first. Until the nodes can be broadcast,
    Spark's skew join splits the edges of high-degree nodes. Use a self-loop to include an isolated node.
    """
    edges = checkpoint(edges.select("a", "b").distinct())
    contractions = []
    can_broadcast = False
    while not contractions or not edges.isEmpty():
        representatives = checkpoint(_find_representatives(edges))
        can_broadcast = can_broadcast or fits_broadcast(representatives)
        strategy = "broadcast" if can_broadcast else "merge"
        contractions.append((representatives, strategy))
        edges = checkpoint(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", representatives, strategy),
                    "b",
                    representatives,
                    strategy,
                )
            )
        )
    labels, strategy = contractions.pop()
    for previous_labels, next_strategy in reversed(contractions):
        labels = _relabel_nodes(previous_labels, "leader", labels, strategy)
        strategy = next_strategy
    return labels.select("node", F.col("leader").alias("component"))


def _propagate_scores(
    edges: DataFrame,
    scores: DataFrame,
    hub_salts: Salts,
    new_score: Column,
    iterations: int,
) -> DataFrame:
    """Run the PageRank iterations, in which each node sends an equal ``share`` of its score to every neighbour."""
    join_keys = ["node"]
    message_columns = ["node", (F.col("score") / F.col("degree")).alias("share")]
    if hub_salts:
        edges = edges.withColumn(
            "salt", assign_salt("node", hub_salts, F.xxhash64("neighbour"))
        )
        join_keys.append("salt")
        message_columns.append(explode_salts("node", hub_salts).alias("salt"))
    # A node receives one message per neighbour, so counting messages gives its degree without a join.
    receiver = F.col("neighbour").alias("node")
    degree = F.count("*").alias("degree")

    # Partition, sort and cache the edges once, so each iteration only shuffles scores.
    with cached(
        edges.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as cached_edges:
        for iteration in range(1, iterations + 1):
            messages = cached_edges.join(
                scores.select(message_columns).hint("merge"), join_keys
            )
            scores = messages.groupBy(receiver).agg(degree, new_score.alias("score"))
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
    return scores


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node``'s ``degree`` and PageRank ``score`` after a fixed number of iterations.

    The input must have no duplicate edges or self-loops. Scores are initialized uniformly and always sum to 1.
    Edges of hubs (high-degree nodes) are salted, so no single task processes all of a hub's edges.
    """
    spark = edges.sparkSession
    directed_edges = _to_bidirectional_edges(checkpoint(edges))
    degrees = checkpoint(
        directed_edges.groupBy("node").agg(F.count("*").alias("degree"))
    )
    node_count, edge_count = degrees.agg(F.count("*"), F.sum("degree")).first()
    if not node_count:
        return degrees.withColumn("score", F.lit(0.0))
    initial_scores = degrees.withColumn("score", F.lit(1 / node_count))
    new_score = (1 - damping) / node_count + damping * F.sum("share")

    # All iterations have the same plan and data size, so set the partition count once and skip AQE replanning.
    tasks = task_count(spark, edge_count, *_EDGES_PER_TASK)
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(tasks),
        },
    ):
        # Safe to collect: each hub has at least 0.1% of the edges, so there are fewer than 1,000 hubs.
        hubs = degrees.filter(
            F.col("degree") > hot_key_threshold(spark) * edge_count
        ).collect()
        return _propagate_scores(
            directed_edges,
            initial_scores,
            allocate_salts(spark, dict(hubs)),
            new_score,
            iterations,
        )

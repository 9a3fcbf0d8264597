"""Exact k-nearest-neighbour search for low-dimensional points.

A k-d tree partitions the space into cells with roughly equal point counts, and the points are shuffled twice:

1. Within its home cell, each point gets a search radius guaranteed to contain at least k neighbours.
2. The point is replicated to every cell within that radius, and each cell returns its nearest candidates.

Spark then keeps the top k candidates. No true neighbour is missed, and a point is compared only with nearby points.

Every task needs the whole tree, which limits the number of cells. If that leaves the cells too large, each is
split randomly into slices, and a task searches one pair of slices at a time.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from daymill.operators.ranking import top_n_per_group
from daymill.plans.sizing import task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_POINTS = 100_000
CUT_CELLS = 1 << 16
SAMPLE_POINTS_PER_CELL = 32
BLOCK_POINTS = 128

# Maximum jitter added to coordinates during the search, so that the tree can split clusters of duplicate points.
JITTER = 1e-13


class Cuts(NamedTuple):
    """A k-d tree in heap layout: node ``i`` splits ``axes[i]`` at ``values[i]`` into ``2i`` and ``2i + 1``."""

    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def through(cls, points: np.ndarray, num_leaves: int) -> "Cuts":
        """Build a tree by median splits on the highest-variance axis. ``num_leaves`` must be a power of two."""
        axes = np.zeros(num_leaves, dtype=np.intp)
        values = np.zeros(num_leaves)
        points_by_node = {1: points}
        for node in range(1, num_leaves):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                values[node] = np.median(node_points[:, axes[node]])
            is_above = node_points[:, axes[node]] > values[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_above],
                node_points[is_above],
            )
        return cls(axes, values)

    def reached(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points inside it or closer to it than their search radius."""
        unbounded = np.full(points.shape[1], np.inf)
        stack = [
            (1, np.arange(len(points)), np.zeros(len(points)), -unbounded, unbounded)
        ]
        while stack:
            node, indices, sq_dists, low, high = stack.pop()
            if not len(indices):
                continue
            if node >= len(self.axes):
                yield node - len(self.axes), indices
                continue
            axis, split = self.axes[node], self.values[node]
            coords = points[indices, axis]
            axis_mask = np.arange(len(low)) == axis
            # Squared distance to the child on the opposite side of the split.
            far_sq_dists = (
                sq_dists
                - (coords - coords.clip(low[axis], high[axis])) ** 2
                + (coords - split) ** 2
            )
            left_child = (
                2 * node,
                coords <= split,
                low,
                np.where(axis_mask, split, high),
            )
            right_child = (
                2 * node + 1,
                coords > split,
                np.where(axis_mask, split, low),
                high,
            )
            for child, same_side, *bounds in (left_child, right_child):
                in_range = same_side | (far_sq_dists < sq_radii[indices])
                stack.append(
                    (
                        child,
                        indices[in_range],
                        np.where(same_side, sq_dists, far_sq_dists)[in_range],
                        *bounds,
                    )
                )

    def homes(self, points: np.ndarray) -> dict[int, np.ndarray]:
        """Map each non-empty leaf to the indices of the points it contains."""
        return dict(self.reached(points, np.zeros(len(points))))


def _get_coordinates(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [rows[name].to_numpy() for name in rows.column_names if name.startswith("x")]
    )


def _get_jittered_coordinates(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the search coordinates, with deterministic jitter from a multiplicative hash of the id."""
    coords = _get_coordinates(rows)
    multipliers = np.random.default_rng(0).integers(2**63, size=coords.shape[1]) | 1
    return coords + np.outer(rows["id"].to_numpy(), multipliers) * (
        JITTER / 2**63
    ) * np.abs(coords).clip(1)


def _squared_distances(
    queries: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances, computed with one matrix product, and an error bound per query."""
    queries = queries - targets[0]
    targets = targets - targets[0]
    query_sq = (queries**2).sum(axis=1)
    target_sq = (targets**2).sum(axis=1)
    return queries @ (-2 * targets.T) + target_sq + query_sq[:, None], 1e-14 * (
        query_sq + target_sq.max()
    )


def _top_k_indices(query_idx: np.ndarray, sq_dists: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest candidates, sorted by query and distance."""
    order = np.lexsort((sq_dists, query_idx))
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]


def _blocks(points: np.ndarray, k: int) -> Cuts:
    """Build a tree that splits a cell into blocks small enough for brute-force search but larger than ``k``."""
    return Cuts.through(
        points, 1 << (len(points) // max(BLOCK_POINTS, 4 * k)).bit_length()
    )


def _replicate_to_cells(
    rows: pa.RecordBatch, cells: Cuts, sq_radii: np.ndarray
) -> pa.RecordBatch:
    """Replicate each row to every ``cell`` within its search radius."""
    leaves, row_indices = zip(
        *cells.reached(_get_jittered_coordinates(rows), sq_radii), strict=True
    )
    cell_ids = np.repeat(np.array(leaves, dtype=np.int32), list(map(len, row_indices)))
    return rows.take(np.concatenate(row_indices)).append_column(
        "cell", pa.array(cell_ids)
    )


def _assign_home_cells(
    cells: Cuts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _replicate_to_cells(batch, cells, np.zeros(len(batch)))
        for batch in batches
        if len(batch)
    )


def _assign_search_cells(cells: Cuts, k: int, cell: pa.Table) -> pa.Table:
    points = _get_jittered_coordinates(cell)
    sq_radii = np.full(len(points), np.inf)
    for indices in _blocks(points, k).homes(points).values():
        if len(indices) > k:
            sq_dists, error_bound = _squared_distances(points[indices], points[indices])
            sq_radii[indices] = np.partition(sq_dists, k, axis=1)[:, k] + error_bound
    return _replicate_to_cells(
        cell.append_column("radius", pa.array(sq_radii)), cells, sq_radii
    )


def _answer(k: int, cell: pa.Table) -> pa.Table:
    points = _get_jittered_coordinates(cell)
    ids = cell["id"].to_numpy()
    sq_radii = cell["radius"].to_numpy().copy()
    local_idx = np.flatnonzero(cell["home"].to_numpy() == cell["cell"].to_numpy())
    blocks = _blocks(points[local_idx], k)
    indices_by_block = blocks.homes(points[local_idx])
    candidates = [(local_idx[:0], local_idx[:0], sq_radii[:0])]
    for block, queries in blocks.reached(points, sq_radii):
        if block not in indices_by_block:
            continue
        targets = local_idx[indices_by_block[block]]
        approx_sq_dists, error_bound = _squared_distances(
            points[queries], points[targets]
        )
        row, column = np.nonzero(
            approx_sq_dists <= (sq_radii[queries] + error_bound)[:, None]
        )
        query_idx = queries[row]
        target_idx = targets[column]
        sq_dists = ((points[query_idx] - points[target_idx]) ** 2).sum(axis=1)
        # Keep k + 1 candidates because each point also matches itself.
        top_idx = _top_k_indices(query_idx, sq_dists, k + 1)
        candidates.append((query_idx[top_idx], target_idx[top_idx], sq_dists[top_idx]))
        # Once a query has enough candidates, shrink its radius past the jitter to prune any remaining duplicates.
        farthest_idx = top_idx[k:][query_idx[top_idx[k:]] == query_idx[top_idx[:-k]]]
        sq_radii[query_idx[farthest_idx]] = (
            np.sqrt(sq_dists[farthest_idx]) - 10 * JITTER
        ).clip(0) ** 2
    query_idx, target_idx, sq_dists = map(np.concatenate, zip(*candidates, strict=True))
    top_idx = _top_k_indices(query_idx, sq_dists, k + 1)
    top_idx = top_idx[query_idx[top_idx] != target_idx[top_idx]]
    query_idx = query_idx[top_idx]
    target_idx = target_idx[top_idx]
    exact_coords = _get_coordinates(cell)
    distance = np.linalg.norm(
        exact_coords[query_idx] - exact_coords[target_idx], axis=1
    )
    return pa.table(
        {"id": ids[query_idx], "neighbour": ids[target_idx], "distance": distance}
    )


def _group_by_slices(
    rows: DataFrame, num_tasks: int, cell: str, *slice_columns: str
) -> GroupedData:
    """Group by cell and slice columns, distributing the groups evenly across tasks."""
    task_id = F.pmod(
        F.hash(*slice_columns).cast("bigint") + F.col(cell), F.lit(num_tasks)
    ).cast("int")
    return (
        rows.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", cell, *slice_columns)
    )


def nearest_neighbours(
    points: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours: its id, ``rank``, ``neighbour`` and Euclidean ``distance``.

    Ids must be unique integers. Features must not be null and should be roughly unit scale. Distances equal to
    twelve decimal places count as ties. ``points`` is read three times, so checkpoint it if it is expensive.
    """
    coordinates = [
        F.col(feature).cast("double").alias(f"x{axis}")
        for axis, feature in enumerate(features)
    ]
    points = points.select(F.col(id_column).cast("bigint").alias("id"), *coordinates)

    num_points = max(points.count(), 1)
    target_tasks = task_count(
        points.sparkSession, num_points, 8 * BLOCK_POINTS, cell_points
    )
    num_cells = min(1 << (target_tasks - 1).bit_length(), CUT_CELLS)
    # Build the tree from a sample of a few points per cell, at most about two million in total.
    sample = points.sample(
        min(1.0, SAMPLE_POINTS_PER_CELL * num_cells / num_points), seed=0
    )
    cells = Cuts.through(_get_jittered_coordinates(sample.toArrow()), num_cells)

    num_slices = math.ceil(num_points / (num_cells * cell_points))
    num_tasks = num_cells * num_slices
    ddl = points.schema.toNullable().toDDL()
    home_df = points.mapInArrow(
        partial(_assign_home_cells, cells), f"{ddl}, cell int"
    ).withColumnRenamed("cell", "home")
    home_df = home_df.withColumn("slice", F.pmod(F.hash("id"), F.lit(num_slices)))
    replicated_df = _group_by_slices(home_df, num_tasks, "home", "slice").applyInArrow(
        lambda cell: _assign_search_cells(cells, k, cell),
        f"{ddl}, home int, slice int, task int, radius double, cell int",
    )
    paired_df = replicated_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
    )
    paired_df = paired_df.withColumns(
        {"slice": F.least("slice", "other"), "other": F.greatest("slice", "other")}
    )
    candidates = _group_by_slices(
        paired_df, num_tasks, "cell", "slice", "other"
    ).applyInArrow(
        lambda cell: _answer(k, cell), "id bigint, neighbour bigint, distance double"
    )
    if num_slices > 1:
        # Deduplicate: two points in the same slice are compared in every slice pair that includes it.
        candidates = candidates.groupBy("id", "neighbour").agg(
            F.min("distance").alias("distance")
        )
    nearest_df = top_n_per_group(candidates, ["id"], ["distance", "neighbour"], k)
    return nearest_df.select(
        F.col("id").alias(id_column), "rank", "neighbour", "distance"
    )

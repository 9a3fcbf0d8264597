"""Integrity audits for WARC archive replicas using Merkle trees.

A tree is built once per replica, close to its files, and is much smaller than the data. Its levels, from the root down:
the archive, hash buckets of files (``shelf``), files, *spans* of 16 MiB, *ranges* of 64 KiB, and records. A node's
digest covers the keys and digests of its children in order, so equal roots imply equal archives. Otherwise the audit
descends only into mismatched nodes until it reaches the records that differ.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.llm.batches import MIB
from daymill.llm.files import create_output_folder
from daymill.llm.frames import checkpoint_to_parquet, materialize
from daymill.llm.warc import scan_records
from daymill.plans.sizing import broadcast_if_small
from daymill.workspace import scratch_folder

# These constants define the tree layout. Trees with different layouts cannot be compared.
NUM_BUCKETS = 1024
SPAN_BYTES = 16 * MIB
RANGE_BYTES = 64 * 1024

# A node at depth d is keyed by the first d of these columns.
_TREE_LEVELS = ("shelf", "file", "span", "range", "offset")


def _read_level(spark: SparkSession, tree: str, depth: int) -> DataFrame:
    return spark.read.parquet(f"{tree}/level-{depth}")


def _build_parent_nodes(nodes: DataFrame, depth: int) -> DataFrame:
    """Aggregate child nodes into their parents at ``depth``. The tree layout bounds the children per parent."""
    children = F.array_sort(
        F.collect_list(F.struct(F.col(_TREE_LEVELS[depth]).alias("place"), "digest"))
    )
    digest = F.unhex(
        F.sha2(F.concat(F.lit(_TREE_LEVELS[depth]), F.to_json(children)), 256)
    )
    return nodes.groupBy(*_TREE_LEVELS[:depth]).agg(digest.alias("digest"))


def root_digest(spark: SparkSession, tree: str) -> str:
    """Return the root digest of an archive's Merkle tree as a hex string."""
    return _read_level(spark, tree, 0).first()["digest"].hex()


def build_tree(spark: SparkSession, archive: str, tree: str) -> str:
    """Hash the WARC files under ``archive`` into a Merkle tree in the new folder ``tree``, and return its root digest.

    The root depends only on the files' relative paths and contents. An empty archive also has a root.
    """
    tree = create_output_folder(spark, tree)
    level_columns = {
        "shelf": F.pmod(F.xxhash64("file"), F.lit(NUM_BUCKETS)),
        "span": F.floor(F.col("offset") / SPAN_BYTES),
        "range": F.floor(F.col("offset") / RANGE_BYTES),
    }
    nodes = checkpoint_to_parquet(
        scan_records(spark, archive).withColumns(level_columns),
        f"{tree}/level-{len(_TREE_LEVELS)}",
    )
    for depth in reversed(range(len(_TREE_LEVELS))):
        nodes = checkpoint_to_parquet(
            _build_parent_nodes(nodes, depth), f"{tree}/level-{depth}"
        )
    return root_digest(spark, tree)


def _find_mismatched_nodes(
    primary: DataFrame, replica: DataFrame, depth: int
) -> DataFrame:
    """Return the nodes at ``depth`` that differ or exist on only one side, with each side's columns in a struct."""
    join_keys = list(_TREE_LEVELS[:depth])
    joined = primary.select(*join_keys, F.struct("*").alias("primary")).join(
        replica.select(*join_keys, F.struct("*").alias("replica")), join_keys, "full"
    )
    return joined.filter(~F.col("primary.digest").eqNullSafe(F.col("replica.digest")))


def _classify_mismatches(records: DataFrame) -> DataFrame:
    def coalesce_field(field: str) -> Column:
        return F.coalesce(f"primary.{field}", f"replica.{field}").alias(field)

    finding = (
        F.when(F.isnull("replica"), "missing")
        .when(F.isnull("primary"), "unexpected")
        .otherwise("changed")
    )
    return records.select(
        "file",
        "offset",
        finding.alias("finding"),
        *map(coalesce_field, ("length", "record_id", "target_uri")),
        *(
            F.col(f"{side}.intact").alias(f"{side}_intact")
            for side in ("primary", "replica")
        ),
        *(
            F.lower(F.hex(f"{side}.digest")).alias(f"{side}_sha256")
            for side in ("primary", "replica")
        ),
    )


def compare_trees(spark: SparkSession, primary: str, replica: str) -> DataFrame:
    """Return one row per ``file`` and ``offset`` where the records of two trees differ, or no rows if the roots match.

    The ``finding`` is ``changed``, ``missing`` from the replica, or ``unexpected`` in it. Each side's ``intact`` flag
    shows whether its copy passes its gzip checksum (or its block digest, if uncompressed), and therefore which copy
    to repair from. Inserted or deleted bytes shift all later records in the file, so those are reported too.
    """
    trees = primary, replica
    if root_digest(spark, primary) == root_digest(spark, replica):
        return _classify_mismatches(
            _find_mismatched_nodes(
                *(
                    _read_level(spark, tree, len(_TREE_LEVELS)).limit(0)
                    for tree in trees
                ),
                len(_TREE_LEVELS),
            )
        )
    mismatches = materialize(
        _find_mismatched_nodes(*(_read_level(spark, tree, 1) for tree in trees), 1),
        "suspects",
    )
    # Collect the few mismatched buckets into a literal list so predicate pushdown skips all other row groups.
    bucket_filter = F.col("shelf").isin(
        [row.shelf for row in mismatches.select("shelf").collect()]
    )
    for depth in range(2, len(_TREE_LEVELS) + 1):
        parent_keys = list(_TREE_LEVELS[: depth - 1])
        parents = broadcast_if_small(mismatches.select(parent_keys))
        children = (
            _read_level(spark, tree, depth)
            .filter(bucket_filter)
            .join(parents, parent_keys, "semi")
            for tree in trees
        )
        mismatches = materialize(_find_mismatched_nodes(*children, depth), "suspects")
    return _classify_mismatches(mismatches)


def audit_replica(spark: SparkSession, primary: str, replica: str) -> DataFrame:
    """Build Merkle trees for two folders of WARC files and return the findings of :func:`compare_trees`."""
    trees = [scratch_folder(spark, "merkle_tree") for _ in (primary, replica)]
    for archive, tree in zip((primary, replica), trees, strict=True):
        build_tree(spark, archive, tree)
    return compare_trees(spark, *trees)

"""Shared scratch storage that is accessible to all executors and survives executor loss.

All data is stored under the directory configured in ``spark.checkpoint.dir``. The setting is optional only in
local mode, which falls back to a temporary directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daymill.filesystem import get_hadoop_path, qualify_path


def shared_folder(spark: SparkSession) -> str:
    """The URI of this application's own folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and current_dir.startswith(qualify_path(spark, configured_dir))
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="daymill-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Return a name that is prefixed with ``label`` and unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory URI in shared storage without creating the directory."""
    return f"{shared_folder(spark)}/{unique_name(label)}"


@contextmanager
def scratch_until_done(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory that is deleted on success and kept for recovery on failure."""
    scratch_dir = scratch_folder(spark, label)
    yield scratch_dir
    file_system, hadoop_path = get_hadoop_path(spark, scratch_dir)
    file_system.delete(hadoop_path, True)


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty database in shared storage and return its name."""
    name = unique_name(label)
    location = f"{shared_folder(spark)}/{name}"
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :location",
        {"name": name, "location": location},
    )
    return name


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

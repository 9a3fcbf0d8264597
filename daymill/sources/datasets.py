"""Batch and streaming readers for ``<name>.parquet`` datasets and directories of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Streams process a backlog in micro-batches of this size, so a restart reprocesses at most one of them.
BATCH_BYTES = 128 * 1024**3


def dataset_path(data_dir: str, name: str) -> str:
    """Return the dataset's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole dataset."""
    return spark.read.parquet(dataset_path(data_dir, name))


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that also accepts files that are weeks old, which Spark ignores by default."""
    return spark.readStream.options(maxBytesPerTrigger=BATCH_BYTES, maxFileAge="36500d")


def stream_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Stream existing and new Parquet files at ``path``, inferring the schema from the existing files."""
    return file_stream(spark).schema(spark.read.parquet(path).schema).parquet(path)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a file stream."""
    # The file source requires a directory or a glob. The braces form a glob, which can also match a single file.
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}")

"""File system and path utilities built on Spark's Hadoop client."""

from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    file_system, hadoop_path = get_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_nested_folders(
    spark: SparkSession, root: str, prefixes: Sequence[str]
) -> list[str]:
    """List paths relative to ``root`` in which each component starts with the corresponding entry in ``prefixes``."""
    file_system, root_path = get_hadoop_path(spark, root)
    if not file_system.exists(root_path):
        return []
    entries = file_system.listStatus(root_path)
    names = [
        name
        for entry in entries
        if (name := entry.getPath().getName()).startswith(prefixes[0])
    ]
    if len(prefixes) == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in list_nested_folders(spark, f"{root}/{name}", prefixes[1:])
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including the file system scheme."""
    file_system, hadoop_path = get_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def rename_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within the same file system. Raise ``FileExistsError`` if ``target`` already exists."""
    (file_system, source_path), (_, target_path) = get_hadoop_path(
        spark, source
    ), get_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"Could not rename {source} to {target}")


def percent_decode(uri_path: Column) -> Column:
    """Decode ``%XX`` escapes in a path, preserving the plus signs that ``url_decode`` would convert to spaces."""
    decoded = F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))
    return F.when(uri_path.contains("%"), decoded).otherwise(uri_path)


def relative_source_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path, relative to ``root``."""
    _, root_path = get_hadoop_path(spark, qualify_path(spark, root))
    prefix = root_path.toUri().toString().rstrip("/") + "/"
    return percent_decode(F.substring_index("_metadata.file_path", prefix, -1))


def source_path_suffix(num_parts: int) -> Column:
    """Return the last ``num_parts`` components of each row's source file path, e.g. ``folder/file`` for 2."""
    return percent_decode(F.substring_index("_metadata.file_path", "/", -num_parts))


def list_path_suffixes(df: DataFrame, num_parts: int) -> list[str]:
    """List the last ``num_parts`` path components of each input file, including empty ones, without opening any."""
    return [unquote("/".join(uri.split("/")[-num_parts:])) for uri in df.inputFiles()]

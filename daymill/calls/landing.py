"""Read the landing folder, where each region delivers one ``REGION/yyyy-MM-dd.csv`` file per day.

Each file is one (date, region) partition, the unit that loads overwrite. Partition values come only from the path,
never from the file contents. Files with non-matching paths, such as incomplete uploads and copies, are ignored.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from daymill.filesystem import exists, list_path_suffixes, source_path_suffix
from daymill.frames import create_literal_df
from daymill.functions.parsing import is_full_match, parse_integer
from daymill.sources.datasets import file_stream

PARTITION_COLUMNS = ("date", "region")

# CSV header of a call file. Both the header and the data rows have a space before the last field.
FILE_HEADER = "user_id,call_region, call_time"
FILE_SCHEMA = "user_id string, call_region string, call_time string"

# Spark's default open cost of 4 MiB per file distorts task sizing when there are many small files, and packs all
# the large files into the first task. Jobs use this lower cost when reading the landing folder.
SMALL_FILE_SCAN_CONF = {"spark.sql.files.openCostInBytes": "128k"}

# Valid as both a glob and a regular expression.
_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


class CallPartition(NamedTuple):
    """Partition key identifying one region's calls on one date."""

    date: date
    region: str


def _parse_partition_columns(df: DataFrame) -> DataFrame:
    """Parse ``date`` and ``region`` from a well-formed ``file_path``, dropping rows with an invalid calendar date."""
    file_date = F.substring("file_path", -14, 10).try_cast("date")
    parsed_df = df.select(
        file_date.alias("date"),
        F.substring_index("file_path", "/", 1).alias("region"),
        "*",
    )
    return parsed_df.filter(F.col("date").isNotNull())


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Add ``date`` and ``region`` parsed from ``file_path``, dropping rows without a valid landing file path."""
    return _parse_partition_columns(
        df.filter(is_full_match(F.col("file_path"), rf"[^/]+/{_DATE_GLOB}\.csv"))
    )


def filter_regions(df: DataFrame, regions: Collection[str] | None) -> DataFrame:
    """Filter to the given regions, or return all rows if ``regions`` is ``None``."""
    return df if regions is None else df.filter(F.col("region").isin(*regions))


def list_partitions(df: DataFrame) -> list[CallPartition]:
    """Return the distinct (date, region) partitions in ``df``, sorted."""
    return sorted(
        CallPartition(*row)
        for row in df.select(*PARTITION_COLUMNS).distinct().collect()
    )


def cast_call_columns(calls: DataFrame) -> DataFrame:
    """Trim padding from the call fields and cast ``call_time`` to an integer, or null if it is invalid."""
    return calls.select(
        *PARTITION_COLUMNS,
        "user_id",
        F.nullif(F.ltrim("call_region"), F.lit("")).alias("call_region"),
        parse_integer(F.trim("call_time"), "int").alias("call_time"),
    )


def _to_partitioned_lines(records: DataFrame) -> DataFrame:
    lines = records.select(
        source_path_suffix(2).alias("file_path"),
        (~F.col("user_id").eqNullSafe("user_id")).alias("is_call"),
        F.col("user_id").try_cast("bigint").alias("user_id"),
        "call_region",
        "call_time",
    )
    return _parse_partition_columns(lines).drop("file_path")


class LandingSnapshot(NamedTuple):
    """A single listing of the landing folder, so a file arriving mid-scan appears in both DataFrames or neither."""

    files: DataFrame
    """The ``date``, ``region`` and ``file_path`` of every landing file, including files with no calls."""

    calls: DataFrame
    """The call records in those files, with their raw string fields."""

    def slices(self) -> list[CallPartition]:
        """Return the partitions that have a landing file, sorted."""
        return sorted(
            CallPartition(file.date, file.region) for file in self.files.collect()
        )


@dataclass(frozen=True)
class LandingFolder:
    """Batch and streaming reader for the call files under ``root``.

    ``multiline`` lists the files whose fields may contain line breaks, as ``REGION/yyyy-MM-dd.csv``, or is ``True``
    for all files. Unlike other files, multiline files cannot be split across tasks.
    """

    spark: SparkSession
    root: str
    multiline: bool | Collection[str] = False

    def scan(
        self,
        dates: Collection[date] | None = None,
        regions: Collection[str] | None = None,
    ) -> LandingSnapshot:
        """Return a snapshot for the given dates and regions (all by default). Other files are not read.

        Missing files are ignored, but a missing ``root`` raises ``FileNotFoundError``.
        """
        if not exists(self.spark, self.root):
            raise FileNotFoundError(f"There is no landing folder at {self.root}")
        pattern = self._pattern(dates)
        lines = self._read_lines(
            self.spark.read, [pattern] if exists(self.spark, pattern) else []
        )
        paths = create_literal_df(
            self.spark, zip(list_path_suffixes(lines, 2)), "file_path string"
        )
        calls = lines.filter("is_call").drop("is_call")
        return LandingSnapshot(
            filter_regions(with_partition_columns(paths), regions),
            filter_regions(calls, regions),
        )

    def stream_lines(self) -> DataFrame:
        """Stream lines as files arrive. Headers are kept with ``is_call`` false, so files with no calls appear too."""
        return self._read_lines(file_stream(self.spark), self._pattern(None))

    def _pattern(self, dates: Collection[date] | None) -> str:
        date_glob = (
            _DATE_GLOB
            if dates is None
            else "{" + ",".join(day.isoformat() for day in dates) + "}"
        )
        return f"{self.root}/*/{date_glob}.csv"

    def _read_lines(
        self, reader: DataFrameReader | DataStreamReader, path: str | list[str]
    ) -> DataFrame:
        def read_csv(multiline: bool) -> DataFrame:
            # Recursive lookup disables partition discovery for directories named like "a=b".
            return reader.csv(
                path,
                FILE_SCHEMA,
                escape='"',
                multiLine=multiline,
                recursiveFileLookup=True,
            )

        if self.multiline is True or not self.multiline:
            return _to_partitioned_lines(read_csv(bool(self.multiline)))
        is_multiline = source_path_suffix(2).isin(*self.multiline)
        return _to_partitioned_lines(read_csv(False).filter(~is_multiline)).union(
            _to_partitioned_lines(read_csv(True).filter(is_multiline))
        )

"""Parsing, validation and ingestion of the shop's CSV export.

The export has nine comma-separated fields, none quoted or trimmed. Files are concatenated upstream, so
headers and blank lines can appear anywhere. Lines are split and parsed using ``EVENT_COLUMNS`` and
``FIELD_PARSERS``, because Spark's CSV reader is too permissive and silently drops tab-only lines.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.filesystem import relative_source_path
from daymill.frames import create_literal_df
from daymill.functions.parsing import (
    parse_decimal,
    parse_id,
    parse_integer,
    parse_utc_time,
)
from daymill.plans.evaluation import with_columns_once
from daymill.shop.events import DATE_PARTITION_COLUMNS, EVENT_COLUMNS, with_event_date
from daymill.sources.tables import replace_table
from daymill.workspace import checkpoint

log = logging.getLogger(__name__)

# Parsers for the non-string fields, in validation order.
FIELD_PARSERS: dict[str, Callable[[Column], Column]] = {
    "event_time": parse_utc_time,
    "product_id": parse_id,
    "category_id": parse_id,
    "price": parse_decimal,
    "user_id": parse_id,
}


class LineCounts(NamedTuple):
    """Line counts by validation outcome. They sum to the export's total line count."""

    passed: int
    failed: int
    skipped: int


def _parse_fields(df: DataFrame) -> DataFrame:
    return with_event_date(
        df.withColumns(
            {name: parse(F.col(name)) for name, parse in FIELD_PARSERS.items()}
        )
    )


def events_from_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into a typed event, skipping blank lines and headers. Malformed values become null."""
    return _parse_fields(
        _split_lines(lines.filter(~_is_skipped())).drop("line", "field_count")
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read events from the plain or gzipped CSV files under ``path`` and add ``event_date``."""
    return events_from_lines(
        spark.read.text(path, recursiveFileLookup=True).toDF("line")
    )


def ingest_export(spark: SparkSession, path: str, table: str) -> None:
    """Overwrite the events table with the export under ``path``, partitioned by date."""
    replace_table(read_export(spark, path), table, DATE_PARTITION_COLUMNS)


def read_export_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read each raw ``line`` of the files under ``directory``, along with its ``file_name``."""
    lines = spark.read.text(directory, recursiveFileLookup=True)
    return lines.select(
        relative_source_path(spark, directory).alias("file_name"),
        F.col("value").alias("line"),
    )


def _is_skipped() -> Column:
    return (F.trim("line") == "") | F.col("line").startswith("event_time,")


def _split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into the nine string fields and add ``field_count``. Empty fields become null."""
    tokens = F.col("_pieces")
    fields = {
        name: F.nullif(F.get(tokens, index), F.lit(""))
        for index, name in enumerate(EVENT_COLUMNS)
    }
    tokenized_lines = with_columns_once(lines, {"_pieces": F.split("line", ",")})
    return tokenized_lines.withColumns({"field_count": F.size(tokens), **fields}).drop(
        "_pieces"
    )


def _first_failed_check() -> Column:
    """Return the name of the first check that a split line fails, or null. Only ``event_time`` is non-nullable."""
    failed_check = F.when(F.col("field_count") != len(EVENT_COLUMNS), "field_count")
    for name, parse in FIELD_PARSERS.items():
        parse_failed = parse(F.col(name)).isNull()
        failed_check = failed_check.when(
            (
                parse_failed
                if name == "event_time"
                else F.col(name).isNotNull() & parse_failed
            ),
            name,
        )
    return failed_check


def validate_export(
    lines: DataFrame, events_table: str, quarantine_table: str
) -> LineCounts:
    """Write valid lines as typed events and quarantine malformed lines with a ``reason``.

    ``lines`` holds the raw text in ``line``. Its other columns are source metadata and are carried into the
    quarantine table. Both tables are overwritten.
    """
    reason = F.col("reason")
    checked_lines = _split_lines(lines).withColumn(
        "reason", F.when(_is_skipped(), "skipped").otherwise(_first_failed_check())
    )
    # One scan checkpoints the few failed or skipped lines and another writes the events. The counts need no rescan.
    rejected_lines = checkpoint(
        checked_lines.filter(reason.isNotNull()).select(*lines.columns, "reason")
    )
    # Each input file has only a few malformed lines; rebalance to avoid writing one small file per input file.
    replace_table(
        rejected_lines.filter(reason != "skipped").hint("rebalance"), quarantine_table
    )
    replace_table(
        _parse_fields(checked_lines.filter(reason.isNull()).select(*EVENT_COLUMNS)),
        events_table,
        DATE_PARTITION_COLUMNS,
    )
    failed, skipped = rejected_lines.agg(
        F.count_if(reason != "skipped"), F.count_if(reason == "skipped")
    ).first()
    counts = LineCounts(lines.sparkSession.table(events_table).count(), failed, skipped)
    log.info("%d lines passed, %d failed and %d were skipped", *counts)
    return counts


def infer_export_schema(lines: DataFrame) -> DataFrame:
    """Count values by type for each of the nine fields and infer the narrowest type that fits them all.

    Unlike the CSV reader's schema inference, this shows how many values deviate from a column's expected type.
    """
    value = F.col("value")
    value_type = (
        F.when(value.isNull(), "null")
        .when(parse_integer(value).isNotNull(), "integer")
        .when(parse_decimal(value).isNotNull(), "decimal")
        .when(parse_utc_time(value).isNotNull(), "timestamp")
        .otherwise("text")
    )
    type_names = ("null", "integer", "decimal", "timestamp", "text")
    type_counts = (
        _split_lines(lines.filter(~_is_skipped()))
        .unpivot([], list(EVENT_COLUMNS), "column_name", "value")
        .groupBy("column_name", value_type.alias("kind"))
        .count()
        .groupBy("column_name")
        .agg(
            *(
                F.sum(F.when(F.col("kind") == name, F.col("count"))).alias(
                    f"{name}_count"
                )
                for name in type_names
            )
        )
    )
    integer_count, decimal_count, timestamp_count, text_count = (
        F.col(f"{name}_count") for name in type_names[1:]
    )
    non_null_count = integer_count + decimal_count + timestamp_count + text_count
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(non_null_count == integer_count, "bigint")
        .when(non_null_count == integer_count + decimal_count, "double")
        .when(non_null_count == timestamp_count, "timestamp")
        .otherwise("string")
    )
    positions = create_literal_df(
        lines.sparkSession,
        enumerate(EVENT_COLUMNS, 1),
        "position int, column_name string",
    )
    return (
        positions.join(type_counts, "column_name", "left")
        .fillna(0)
        .select("position", *type_counts.columns, inferred_type.alias("inferred_type"))
        .orderBy("position")
    )

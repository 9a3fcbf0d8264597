"""Jobs for the daily regional call files and the call count serving table."""

from collections.abc import Collection, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daymill.calls import reports, serving
from daymill.calls.counts import count_calls, save_call_counts, save_field_counts
from daymill.calls.landing import LandingFolder
from daymill.calls.synthetic import write_landing_files, generate_calls
from daymill.sources.jdbc import Database


def get_serving_table(
    spark: SparkSession,
    table: str,
    jdbc_url: str | None,
    jdbc_properties: Path | None,
    strict: bool,
) -> serving.ServingTable:
    """Return a JDBC serving table if ``jdbc_url`` is set, otherwise a catalog serving table.

    Credentials are read from a ``key=value`` properties file because command lines are visible to other users.
    """
    if jdbc_url is None:
        return serving.CatalogServingTable(spark, table)
    lines = jdbc_properties.read_text().splitlines() if jdbc_properties else []
    properties = dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return serving.DatabaseServingTable(
        spark, Database(jdbc_url, properties), table, strict
    )


def _fail_if_rejected(report: serving.LoadReport) -> None:
    if report.refused:
        raise SystemExit(
            "Refused slices: "
            + ", ".join(
                f"{partition.region}/{partition.date}" for partition in report.refused
            )
        )


def generate(
    spark: SparkSession,
    landing_root: str,
    first: date,
    last: date,
    calls_per_day: int = 100_000,
) -> None:
    """Write synthetic calls for a date range to a landing folder, for testing the load jobs."""
    write_landing_files(generate_calls(spark, first, last, calls_per_day), landing_root)


def count(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    dates: Collection[date] | None = None,
) -> None:
    """Count each user's calls in the landing files, and save the counts as CSV by region and date."""
    save_call_counts(LandingFolder(spark, landing_root).scan(dates), output_root)


def count_fields(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    regions: Collection[str],
    dates: Collection[date] | None = None,
) -> None:
    """Count each user's non-empty fields in the given regions' landing files, and save the counts as CSV."""
    snapshot = LandingFolder(spark, landing_root).scan(dates, regions)
    save_field_counts(snapshot.calls, regions, output_root, snapshot.slices())


def load(
    spark: SparkSession,
    landing_root: str,
    run_date: date,
    table: str,
    through: date | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: Path | None = None,
    strict: bool = False,
) -> None:
    """Load one day's landing files, or backfill an inclusive date range, into a catalog or database table."""
    target = get_serving_table(spark, table, jdbc_url, jdbc_properties, strict)
    _fail_if_rejected(
        serving.backfill(
            LandingFolder(spark, landing_root), run_date, through or run_date, target
        )
    )


def load_counts(
    spark: SparkSession,
    counts_root: str,
    table: str,
    jdbc_url: str | None = None,
    jdbc_properties: Path | None = None,
    strict: bool = False,
) -> None:
    """Load saved count files into a catalog or database table."""
    target = get_serving_table(spark, table, jdbc_url, jdbc_properties, strict)
    _fail_if_rejected(serving.load_count_files(spark, counts_root, target))


def insert_absent(
    spark: SparkSession,
    landing_root: str,
    table: str,
    dates: Collection[date] | None = None,
) -> None:
    """Insert missing counts into a catalog table without updating existing rows."""
    calls = LandingFolder(spark, landing_root).scan(dates).calls
    serving.CatalogServingTable(spark, table).insert_absent(count_calls(calls))


def missing(
    landing_root: str,
    served: DataFrame,
    first: date,
    last: date,
    regions: Sequence[str],
) -> DataFrame:
    """Show the (date, region) partitions with no landing file and the number of stale serving table rows for each."""
    files = LandingFolder(served.sparkSession, landing_root).scan().files
    return reports.find_missing_partitions(files, served, regions, first, last)


def reconcile(
    landing_root: str, served: DataFrame, dates: Collection[date] | None = None
) -> DataFrame:
    """Show count mismatches between the serving table and the landing files."""
    return reports.reconcile(
        *LandingFolder(served.sparkSession, landing_root).scan(dates), served
    )


def top_callers(
    spark: SparkSession,
    landing_root: str,
    dates: Collection[date] | None = None,
    n: int = 3,
) -> DataFrame:
    """Show the top callers by call count for each date and region."""
    return reports.get_top_callers(
        LandingFolder(spark, landing_root).scan(dates).calls, n
    )


def call_times(
    spark: SparkSession, landing_root: str, dates: Collection[date] | None = None
) -> DataFrame:
    """Show call volume and duration by date and region."""
    return reports.summarize_call_times(
        LandingFolder(spark, landing_root).scan(dates).calls
    )


JOBS = (
    generate,
    count,
    count_fields,
    load,
    load_counts,
    insert_absent,
    missing,
    reconcile,
    top_callers,
    call_times,
)

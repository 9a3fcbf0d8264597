"""Run the call reports with default settings on the datasets in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daymill.calls import reports
from daymill.calls.landing import with_partition_columns
from daymill.sources.datasets import read_dataset
from daymill.workspace import scratch_folder

# Regions expected to deliver a file every day, and the date range to audit.
REGIONS = ("MSK", "SPB", "KHB", "POV", "SIB", "SOU")
AUDIT_PERIOD = date(2024, 2, 1), date(2024, 3, 3)


def archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived listing of landing files and add partition columns."""
    return with_partition_columns(read_dataset(spark, data_dir, "call_files"))


def archived_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived call records from all landing files, with their raw string fields."""
    return with_partition_columns(read_dataset(spark, data_dir, "call_rows"))


def served_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the serving table snapshot and rename its columns to match the load jobs."""
    column_mapping = {
        "call_date": "date",
        "region_code": "region",
        "call_count": "count",
    }
    return read_dataset(spark, data_dir, "served_calls").withColumnsRenamed(
        column_mapping
    )


def missing_call_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partitions with no landing file and the number of stale serving table rows for each."""
    files = archived_files(spark, data_dir)
    served = served_counts(spark, data_dir)
    return reports.find_missing_partitions(files, served, REGIONS, *AUDIT_PERIOD)


def calls_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the serving table with the landing files, returning missing, extra, duplicate or mismatched counts."""
    files = archived_files(spark, data_dir)
    calls = archived_calls(spark, data_dir)
    return reports.reconcile(files, calls, served_counts(spark, data_dir))


def top_callers_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three callers by call count for each date and region, including ties."""
    return reports.get_top_callers(archived_calls(spark, data_dir))


def call_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize call volume and duration by date and region."""
    return reports.summarize_call_times(archived_calls(spark, data_dir))

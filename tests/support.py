"""Helpers for building test data and comparing results against DuckDB."""

import math
import os
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daymill.calls.landing import FILE_HEADER
from daymill.music.catalogue import AUDIO_FEATURES
from daymill.plans.inspection import operators

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set.
few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=HealthCheck,
)

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")

SCHEMAS = {
    "market_events": {
        "event_time": _TIME,
        "event_type": _TEXT,
        "product_id": _ID,
        "category_id": _ID,
        "category_code": _TEXT,
        "brand": _TEXT,
        "price": pa.float64(),
        "user_id": _ID,
        "user_session": _TEXT,
        "arrival_date": pa.date32(),
    },
    "market_export": {"line_id": _ID, "file_name": _TEXT, "line": _TEXT},
    "tracks_raw": {
        "track_id": _ID,
        "name": _TEXT,
        "popularity": pa.int32(),
        "artists": _TEXT,
        "release_date": _TEXT,
        **dict.fromkeys(AUDIO_FEATURES, pa.float64()),
    },
    "city_events": {
        "event_id": _TEXT,
        "city": _TEXT,
        "skew_key": _TEXT,
        "event_date": _TEXT,
    },
    "event_lists": {"event_id": _TEXT, "list_name": _TEXT},
    "skew_tags": {"skew_key": _TEXT, "tag_name": _TEXT, "weight": pa.int32()},
    "call_files": {"file_path": _TEXT, "landed_at": _TIME},
    "call_rows": {
        "file_path": _TEXT,
        "user_id": _ID,
        "call_region": _TEXT,
        "call_time": _TEXT,
    },
    "served_calls": {
        "call_date": pa.date32(),
        "region_code": _TEXT,
        "user_id": _ID,
        "call_count": _ID,
    },
    "documents": {"doc_id": _ID, "text": _TEXT},
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def create_arrow_table(dataset: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the dataset's schema, filling missing fields with null."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[dataset]))


def create_df(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    table = create_arrow_table(dataset, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_datasets(folder: Path, datasets: dict[str, list[dict]]) -> str:
    """Write every dataset to ``folder`` as Parquet; omitted datasets are written with no rows."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, datasets.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(root: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def format_call_file(*lines: str) -> str:
    return "".join(f"{line}\n" for line in (FILE_HEADER, *lines))


def make_event(time: str | None, arrived: str = "2019-12-31", **fields) -> dict:
    return {
        "event_time": time and datetime.fromisoformat(time),
        "arrival_date": date.fromisoformat(arrived),
        **fields,
    }


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def inject_task_failure(df: DataFrame, column: str) -> DataFrame:
    """Return a DataFrame that raises an error inside a Spark task when ``column`` is evaluated."""
    failing_expr = F.when(
        F.spark_partition_id() >= 0, F.raise_error("stopped on purpose")
    ).otherwise(F.col(column))
    return df.repartition(2).withColumn(column, failing_expr)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs and type(ours) is type(theirs)


def assert_same_rows(
    ours: list[tuple], theirs: list[tuple], in_order: bool = False
) -> None:
    """Assert that rows match in value and type, with a small tolerance for floats."""
    if not in_order:
        ours, theirs = sorted(ours, key=_sort_key), sorted(theirs, key=_sort_key)
    assert len(ours) == len(theirs)
    assert [
        pair
        for pair in zip(ours, theirs, strict=True)
        if not all(map(_values_match, *pair))
    ][:3] == []


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that columns and rows match DuckDB's, including row order if the SQL ends in an ``ORDER BY`` line."""
    relation = connect_duckdb(folder).sql(sql)
    assert result_df.columns == relation.columns
    assert_same_rows(
        result_df.collect(),
        relation.fetchall(),
        in_order=sql.splitlines()[-1].startswith("ORDER BY"),
    )


def assert_native_plan(result_df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian products, nested loop joins or scalar Python UDFs."""
    disallowed_operators = {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
        "ArrowEvalPython",
    }
    assert disallowed_operators.isdisjoint(operators(result_df))

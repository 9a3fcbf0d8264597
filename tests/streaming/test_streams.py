"""Streaming results must match the batch results regardless of micro-batch boundaries or restarts."""

import gzip
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from daymill.shop.daily import load_missing_dates
from daymill.shop.sql import EVENT_TYPES_DAILY
from daymill.sources.datasets import stream_parquet
from daymill.streaming import queries, sql
from daymill.streaming.dedup import append_distinct
from daymill.streaming.music import maintain_yearly_chart
from daymill.streaming.runner import StreamRunner
from daymill.streaming.shop import (
    events_per_file,
    ingest_export_files,
    maintain_daily_counts,
    maintain_hourly_sales,
    maintain_open_carts,
    maintain_products,
)
from tests.awkward import make_edge_case_datasets
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    make_event,
    write_datasets,
    write_files,
)

EXPECTED_SQL = {
    queries.event_types_daily_stream: EVENT_TYPES_DAILY,
    queries.hourly_sales_stream: sql.HOURLY_SALES_BY_TYPE,
    queries.product_catalog_stream: sql.LATEST_PRODUCTS,
    queries.city_events_stream_dedup: sql.DISTINCT_CITY_EVENTS,
    queries.yearly_chart_stream: sql.CHARTED_TRACKS,
}


def append_distinct_events(events, table, runner):
    append_distinct(events, table, ["event_date"], runner)


STREAMS = {
    maintain_daily_counts: ("market_events", EVENT_TYPES_DAILY),
    maintain_hourly_sales: ("market_events", sql.HOURLY_SALES_BY_TYPE),
    maintain_products: ("market_events", sql.LATEST_PRODUCTS),
    maintain_open_carts: ("market_events", sql.OPEN_CARTS),
    append_distinct_events: ("city_events", sql.DISTINCT_CITY_EVENTS),
    maintain_yearly_chart: ("tracks_raw", sql.CHARTED_TRACKS),
}


@pytest.fixture
def runner(tmp_path):
    return StreamRunner(str(tmp_path / "checkpoint"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def delete_last_commit(runner):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max(
        Path(runner.checkpoint, "commits").glob("[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, datasets, query):
    assert_matches_sql(query(spark, datasets), EXPECTED_SQL[query], datasets)


@pytest.mark.parametrize("maintain", STREAMS)
def test_stream_handles_out_of_order_rows_restarts_and_replays(
    spark, table, runner, inbox, tmp_path, maintain
):
    dataset, expected_sql = STREAMS[maintain]
    rows = make_edge_case_datasets()[dataset]
    random.Random(0).shuffle(rows)
    for batch_index, batch_rows in enumerate([rows[:300], rows[300:-5], rows[-5:]]):
        pq.write_table(
            create_arrow_table(dataset, batch_rows), inbox / f"{batch_index}.parquet"
        )
        maintain(stream_parquet(spark, str(inbox)), table, runner)
        assert not spark.table(table).isEmpty()
        delete_last_commit(runner)
    full_data_dir = write_datasets(tmp_path, {dataset: rows})
    assert_matches_sql(
        spark.table(table).select(
            connect_duckdb(full_data_dir).sql(expected_sql).columns
        ),
        expected_sql,
        full_data_dir,
    )


@pytest.fixture
def deliver(spark, table, runner, inbox):
    """Provide a function that writes rows to a new input file, runs a stream, and returns its output table."""

    def process_batch(maintain, rows):
        pq.write_table(
            create_arrow_table(STREAMS[maintain][0], rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
        maintain(stream_parquet(spark, str(inbox)), table, runner)
        return spark.table(table)

    return process_batch


def test_small_product_batch_writes_only_changed_rows(spark, table, deliver):
    initial_files = deliver(
        maintain_products,
        [make_event("2019-11-01", product_id=n, price=1.0) for n in range(2000)],
    ).inputFiles()
    products = deliver(
        maintain_products,
        [make_event("2019-11-02", product_id=n, price=2.0) for n in range(100)],
    )
    assert to_multiset(products.select("price", "event_count")) == {
        (1.0, 1): 1900,
        (2.0, 2): 100,
    }
    assert (
        set(initial_files) < set(products.inputFiles())
        and spark.table(f"{table}_changes").count() == 2100
    )


def test_dedup_preserves_empty_dates_without_reading_target_table(deliver):
    duplicate_event = {"event_id": "a", "event_date": ""}
    new_event = {"event_id": "b", "event_date": ""}
    (file_uri,) = deliver(
        append_distinct_events, [duplicate_event, duplicate_event]
    ).inputFiles()
    data_file = Path(unquote(urlparse(file_uri).path))
    original_bytes = data_file.read_bytes()
    # Temporarily corrupt the existing data file so the second batch fails if it reads it.
    data_file.write_bytes(bytes(len(original_bytes)))
    result_df = deliver(append_distinct_events, [duplicate_event, new_event])
    data_file.write_bytes(original_bytes)
    assert to_multiset(result_df.select("event_id", "event_date")) == to_multiset(
        [("a", ""), ("b", "")]
    )


def test_purchase_closes_cart_and_only_newer_cart_event_reopens_it(deliver):
    def process_event(hour, event_type, price=None):
        rows = [
            make_event(
                f"2019-11-01 {hour}:00",
                event_type=event_type,
                price=price,
                user_id=1,
                product_id=2,
            )
        ]
        return [
            (row.carted_at.hour, row.price)
            for row in deliver(maintain_open_carts, rows).collect()
        ]

    assert process_event(10, "cart", 5.0) == [(10, 5.0)]
    assert process_event(12, "purchase") == []
    assert process_event(12, "cart", 6.0) == []
    assert process_event(13, "cart") == [(13, None)]


def test_stream_with_trigger_interval_picks_up_new_files(spark, table, inbox, tmp_path):
    def write_event_file(event_id):
        pq.write_table(
            create_arrow_table(
                "city_events", [{"event_id": event_id, "event_date": "d"}]
            ),
            tmp_path / "upload",
        )
        (tmp_path / "upload").rename(inbox / f"{event_id}.parquet")

    write_event_file("first")
    interval_runner = StreamRunner(
        str(tmp_path / "checkpoint"), interval="100 milliseconds"
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            append_distinct_events,
            stream_parquet(spark, str(inbox)),
            table,
            interval_runner,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        query.processAllAvailable()
        write_event_file("second")
        query.processAllAvailable()
        query.stop()
        future.result()
    assert to_multiset(spark.table(table).select("event_id")) == to_multiset(
        [("first",), ("second",)]
    )


def test_export_lines_are_ingested_exactly_once_and_feed_daily_load(
    spark, database, table, runner, inbox
):
    line = "2019-12-01 08:00:00 UTC,view,1,2,a.b,acme,3.5,4,s\n"
    write_files(
        inbox, {"first.csv": f"event_time,event_type\n{line}{line}\nunreadable\n"}
    )
    ingest_export_files(spark, str(inbox), table, runner)
    delete_last_commit(runner)
    (inbox / "second one.csv.gz").write_bytes(gzip.compress(line.encode()))
    ingest_export_files(spark, str(inbox), table, runner)

    event_date = date(2019, 12, 1)
    expected_counts = [
        ("first.csv", event_date, 2),
        ("first.csv", None, 1),
        ("second one.csv.gz", event_date, 1),
    ]
    assert to_multiset(events_per_file(spark.table(table))) == to_multiset(
        expected_counts
    )
    assert to_multiset(spark.table(table).select("event_date", "price")) == {
        (event_date, 3.5): 3,
        (None, None): 1,
    }
    assert load_missing_dates(spark, table, f"{database}.daily") == ["2019-12-01"]
    assert spark.table(f"{database}.daily").first().event_count == 3

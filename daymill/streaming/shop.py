"""Streaming jobs that incrementally update the shop tables from incoming files and events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymill.filesystem import percent_decode, relative_source_path
from daymill.functions.times import hour_start
from daymill.shop.daily import DAILY_KEY, daily_counts
from daymill.shop.events import DATE_PARTITION_COLUMNS, with_event_date
from daymill.shop.export import events_from_lines
from daymill.sources.change_log import ChangeLog
from daymill.sources.datasets import file_stream
from daymill.sources.merging import rewrite_table
from daymill.sources.tables import build_partition_filter
from daymill.streaming.runner import (
    StreamRunner,
    running_counts,
    stream_target,
    with_batch_id,
)
from daymill.workspace import checkpoint

# Tasks pre-aggregate their events, so the hourly state grows with the time range rather than the event volume.
HOURLY_STATE_STORES = 4


def ingest_export_files(
    spark: SparkSession,
    source_dir: str,
    table: str,
    runner: StreamRunner,
    decode_names: bool = False,
) -> None:
    """Append the events from each new export file in ``source_dir``, along with their source ``file_name``.

    Spark treats files and directories whose names start with ``_`` or ``.`` as incomplete and skips them. If
    exports can have such names, deliver them percent-encoded (``%5Fb.csv`` for ``_b.csv``) and set
    ``decode_names`` to store the original names.
    """
    path = relative_source_path(spark, source_dir)
    lines_df = file_stream(spark).text(source_dir, recursiveFileLookup=True)
    lines_df = lines_df.select(
        percent_decode(path) if decode_names else path, "value"
    ).toDF("file_name", "line")
    runner.append(events_from_lines(lines_df), table, DATE_PARTITION_COLUMNS)


def events_per_file(ingested_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per export file and date, for reconciliation against the source."""
    return ingested_df.groupBy("file_name", "event_date").agg(
        F.count("*").alias("row_count")
    )


def _apply_increments(
    daily_df: DataFrame, increments_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch's increments into the daily counts. Customers are not re-added to rows it already updated."""
    not_yet_applied = ~F.max("batch_id").eqNullSafe(batch_id)
    customer_count = F.zeroifnull(F.max("distinct_customer_count")) + F.zeroifnull(
        F.when(not_yet_applied, F.max("new_customers"))
    )
    grouped = daily_df.unionByName(increments_df, allowMissingColumns=True).groupBy(
        *DAILY_KEY
    )
    totals_df = grouped.agg(
        F.max("event_count").alias("event_count"),
        customer_count.alias("distinct_customer_count"),
    )
    return with_batch_id(totals_df, batch_id)


def maintain_daily_counts(events: DataFrame, table: str, runner: StreamRunner) -> None:
    """Incrementally maintain daily event and exact distinct customer counts that match a full rebuild.

    The state store tracks each user per daily key, plus a null-user row with the key's running event count. Each
    batch adds only its new users to the stored counts, so a late row costs one lookup, not a recount of its date.
    """
    user_id_col = F.explode(F.array_distinct(F.array("user_id", F.lit(None)))).alias(
        "user_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_customers = F.count_if(
            F.col("_is_new") & F.col("user_id").isNotNull()
        ).alias("new_customers")
        increments_df = checkpoint(
            batch_df.groupBy(*DAILY_KEY).agg(
                F.max("_copies").alias("event_count"), new_customers
            )
        )
        partition_filter = build_partition_filter(increments_df, DATE_PARTITION_COLUMNS)
        rewrite_table(
            batch_df.sparkSession,
            table,
            lambda daily_df: _apply_increments(
                daily_df.filter(partition_filter), increments_df, batch_id
            ),
        )

    with stream_target(
        table, with_batch_id(daily_counts(events), 0), DATE_PARTITION_COLUMNS
    ):
        runner.for_each_change(
            running_counts(with_event_date(events).select(*DAILY_KEY, user_id_col)),
            process_batch,
        )


def maintain_hourly_sales(events: DataFrame, table: str, runner: StreamRunner) -> None:
    """Maintain the event count and total price per hour and event type, partitioned by date."""
    totals_df = (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(hour_start(F.col("event_time")).alias("hour_id"), "event_type")
        .agg(F.count("*").alias("hourly_count"), F.sum("price").alias("hourly_sum"))
        .withColumn("event_date", F.col("hour_id").cast("date"))
    )
    runner.upsert(
        totals_df,
        table,
        ["hour_id", "event_type"],
        DATE_PARTITION_COLUMNS,
        HOURLY_STATE_STORES,
    )


def maintain_products(events: DataFrame, table: str, runner: StreamRunner) -> None:
    """Maintain each product's latest category, brand and price, first and last event times, and event count.

    The latest row is selected with ``max``, so arrival order does not matter. ``table`` is a view over a change log.
    """
    products_df = (
        events.filter(F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max(F.struct("event_time", "price", "category_id", "brand")).alias(
                "latest"
            ),
            F.min("event_time").alias("first_seen"),
            F.count("*").alias("event_count"),
        )
        .select(
            "product_id",
            "latest.category_id",
            "latest.brand",
            "latest.price",
            "first_seen",
            F.col("latest.event_time").alias("last_seen"),
            "event_count",
        )
    )
    runner.log_changes(products_df, ChangeLog(table, ["product_id"]))


def maintain_open_carts(events: DataFrame, table: str, runner: StreamRunner) -> None:
    """Maintain the products that users added to a cart and have not since purchased or removed, across sessions.

    Only the latest cart event and latest purchase or removal per user and product are used, so arrival order does
    not matter. Closed entries stay in state so late cart events cannot reopen them. ``table`` is a change log view.
    """
    is_cart = F.col("event_type") == "cart"
    keys = ["user_id", "product_id"]
    cart_items_df = (
        events.filter(F.col("event_type").isin("cart", "purchase", "remove_from_cart"))
        .dropna(subset=[*keys, "event_time"])
        .groupBy(keys)
        .agg(
            F.max(
                F.when(
                    is_cart, F.struct(F.col("event_time").alias("carted_at"), "price")
                )
            ).alias("cart"),
            F.max(F.when(~is_cart, F.col("event_time"))).alias("closed_at"),
        )
        .filter(F.col("cart").isNotNull())
    )
    is_open = F.col("closed_at").isNull() | (
        F.col("closed_at") < F.col("cart.carted_at")
    )
    runner.log_changes(
        cart_items_df.select(*keys, "cart.*", is_open.alias("is_open")),
        ChangeLog(table, keys, "is_open"),
    )

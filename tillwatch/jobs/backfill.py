"""Backfill the event history from a relational orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.types import TimestampType

from tillwatch.events import ORDERS
from tillwatch.functions.amounts import AMOUNT_TYPE, zero_if_null
from tillwatch.functions.layout import CHUNK_SIZE, JSON_WRITE_OPTIONS
from tillwatch.functions.times import encode_time_array, ntz_to_utc_timestamp
from tillwatch.sources.folders import read_events
from tillwatch.sources.tables import load_table
from tillwatch.storage import scratch_path


def events_from_order_table(order_table: DataFrame, line_items: DataFrame) -> DataFrame:
    """Build one order event per ``o_orderkey``, counting its line items by ``l_orderkey``.

    Prices that are non-finite or overflow ``AMOUNT_TYPE`` become null.
    """
    item_counts = line_items.groupBy(col("l_orderkey").alias("o_orderkey")).count()
    created = col("o_orderdate")
    if not isinstance(order_table.schema["o_orderdate"].dataType, TimestampType):
        created = ntz_to_utc_timestamp(created.cast("timestamp_ntz"))
    return order_table.join(item_counts, "o_orderkey", "left").select(
        lit(ORDERS.event_type).alias("event_type"),
        current_timestamp().alias("stored_at"),
        col("o_orderkey").cast("bigint").alias("order_id"),
        col("o_custkey").cast("bigint").alias("user_id"),
        col("o_totalprice").try_cast(AMOUNT_TYPE).alias("total"),
        zero_if_null("count").cast("int").alias("item_count"),
        encode_time_array(created).alias("created_at"),
    )


def backfill(order_table: DataFrame, line_items: DataFrame, output_path: str) -> None:
    """Write order events as JSON Lines to a new directory that the report can read as a history."""
    events = events_from_order_table(order_table, line_items).select(
        *ORDERS.stored_fields()
    )
    events.write.options(**JSON_WRITE_OPTIONS, maxRecordsPerFile=CHUNK_SIZE).json(
        output_path
    )


def backfill_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ``orders`` and ``lineitem`` tables into stored order events."""
    path = scratch_path(spark, "backfill")
    backfill(
        load_table(spark, data_dir, "orders"),
        load_table(spark, data_dir, "lineitem"),
        path,
    )
    events = read_events(spark, ORDERS, path).select(*ORDERS.stored_fields())
    return events.select(
        "orderId", "eventType", "userId", "total", "itemCount", "createdAt"
    )

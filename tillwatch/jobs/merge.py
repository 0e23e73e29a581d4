"""Idempotently merge incoming events into stored tables.

The tables are range-partitioned by order id, and only partitions with incoming ids are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillwatch.events import ALERTS, ORDERS
from tillwatch.plans.orders import (
    CURRENT_ORDER_COLUMNS,
    VERSION_ORDER,
    get_latest_versions,
)
from tillwatch.sinks.table import VersionedTable, id_range_partitions
from tillwatch.sources.files import parse_file_events
from tillwatch.sources.tables import load_alerts, load_files, load_orders
from tillwatch.storage import materialize, scratch_path

# Alert rows that match on these columns are duplicates.
ALERT_MERGE_KEYS = ("order_id", "user_id", "total", "razones", "detected")


def create_order_table(orders: DataFrame, path: str) -> VersionedTable:
    """Open the table of each order's latest version, initializing it from ``orders`` if new."""
    table = VersionedTable(
        orders.sparkSession,
        path,
        ["order_id"],
        partition=id_range_partitions("order_id"),
    )
    latest = get_latest_versions(orders).select(*CURRENT_ORDER_COLUMNS)
    table.replace(latest.withColumn("change", lit("kept")), version=0)
    return table


def upsert_orders(table: VersionedTable, orders: DataFrame) -> None:
    """Insert new orders, and update existing ones if the incoming version is strictly newer."""
    incoming = materialize(get_latest_versions(orders))
    version = struct(*VERSION_ORDER)
    existing = table.read(table.partitions_of(incoming)).select(
        "order_id", version.alias("stored")
    )
    change = when(col("stored").isNull(), "inserted").when(
        version > col("stored"), "updated"
    )
    table.update(
        incoming.join(existing, "order_id", "left")
        .select(*CURRENT_ORDER_COLUMNS, change.alias("change"))
        .where(col("change").isNotNull())
    )


def create_alert_table(alerts: DataFrame, path: str) -> VersionedTable:
    """Open the table of distinct alerts, initializing it from ``alerts`` if new."""
    table = VersionedTable(
        alerts.sparkSession, path, partition=id_range_partitions("order_id")
    )
    table.replace(_deduplicate_alerts(alerts, "history"), version=0)
    return table


def insert_new_alerts(
    table: VersionedTable, alerts: DataFrame, origin: str = "files"
) -> None:
    """Insert alerts that are not yet in the table. Existing alerts are never updated."""
    incoming = materialize(_deduplicate_alerts(alerts, origin))
    existing = table.read(table.partitions_of(incoming))
    join_condition = [
        incoming[key].eqNullSafe(existing[key]) for key in ALERT_MERGE_KEYS
    ]
    table.update(incoming.join(existing, join_condition, "anti"))


def merge_files(files: DataFrame, path: str) -> tuple[VersionedTable, VersionedTable]:
    """Merge raw files into the order and alert tables under ``path``, creating them if needed."""
    orders = parse_file_events(files, ORDERS)
    alerts = parse_file_events(files, ALERTS)
    order_table = create_order_table(orders.limit(0), f"{path}/current-orders")
    alert_table = create_alert_table(alerts.limit(0), f"{path}/distinct-alerts")
    upsert_orders(order_table, orders)
    insert_new_alerts(alert_table, alerts)
    return order_table, alert_table


def _deduplicate_alerts(alerts: DataFrame, origin: str) -> DataFrame:
    return (
        alerts.dropna(how="all", subset=list(ALERT_MERGE_KEYS))
        .groupBy(*ALERT_MERGE_KEYS)
        .agg(lit(origin).alias("origin"), F.min("stored_at").alias("stored_at"))
    )


def merge_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw order files into a table of each order's latest version."""
    table = create_order_table(
        load_orders(spark, data_dir), scratch_path(spark, "orders")
    )
    upsert_orders(table, parse_file_events(load_files(spark, data_dir, ORDERS), ORDERS))
    return table.read()


def merge_alert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw alert files into the alert table, deduplicating resent alerts."""
    table = create_alert_table(
        load_alerts(spark, data_dir), scratch_path(spark, "alerts")
    )
    insert_new_alerts(
        table, parse_file_events(load_files(spark, data_dir, ALERTS), ALERTS)
    )
    return table.read()

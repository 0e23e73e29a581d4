"""Export typed tables to the JSON storage layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillwatch.events import ALERTS, ORDERS, filter_with_event_time
from tillwatch.functions.layout import CHUNK_SIZE, day_partition_path, to_json_line
from tillwatch.functions.times import encode_time_array, utc_date
from tillwatch.jobs.report import run_report
from tillwatch.operators.skew import salted_join
from tillwatch.plans.orders import get_alerted_order_ids
from tillwatch.sinks.folders import count_written_lines, write_bulk_history
from tillwatch.sources.tables import load_histories, load_orders
from tillwatch.storage import scratch_path


def serialize_orders(orders: DataFrame) -> DataFrame:
    """Serialize each complete order as a new event, with its day ``folder`` and JSON ``line``."""
    complete = orders.dropna(
        subset=["order_id", "user_id", "total", "item_count", "stored_at"]
    )
    events = filter_with_event_time(complete, "created").withColumns(
        {
            "event_type": lit(ORDERS.event_type),
            "created_at": encode_time_array("created"),
        }
    )
    folder = day_partition_path(utc_date("created"))
    return events.select(
        "order_id", folder.alias("folder"), to_json_line(ORDERS).alias("line")
    )


def assign_order_date_partitions(
    orders: DataFrame, alerts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign orders to their creation date partition and alerts to their order's earliest one.

    A row whose date cannot be determined keeps its current partition.
    """
    orders = orders.withColumn(
        "folder_date", coalesce(utc_date("created"), "folder_date")
    )
    alerted_orders = salted_join(
        orders, get_alerted_order_ids(alerts), ["order_id"], "semi"
    )
    order_dates = alerted_orders.groupBy("order_id").agg(
        F.min("folder_date").alias("order_day")
    )
    alerts = (
        salted_join(alerts, order_dates, ["order_id"])
        .withColumn("folder_date", coalesce("order_day", "folder_date"))
        .drop("order_day")
    )
    return orders, alerts


def export_history(
    orders: DataFrame, alerts: DataFrame, output_path: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Overwrite the bulk history at ``output_path``; return line and file counts per partition."""
    spark = orders.sparkSession
    orders, alerts = assign_order_date_partitions(orders, alerts)
    paths = write_bulk_history(
        spark, {ORDERS: orders, ALERTS: alerts}, output_path, chunk_size
    )
    order_stats, alert_stats = (
        count_written_lines(spark, path).withColumn("prefix", lit(kind.bulk_prefix))
        for kind, path in paths.items()
    )
    return order_stats.unionByName(alert_stats).select(
        "prefix",
        day_partition_path("folder_date").alias("folder"),
        "line_count",
        "file_count",
        "max_file_lines",
    )


def encode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete orders in their exact storage format: partition path and JSON line."""
    return serialize_orders(load_orders(spark, data_dir))


def write_history_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both histories partitioned by order date, and return the counts per partition."""
    return export_history(
        *load_histories(spark, data_dir), scratch_path(spark, "export")
    )


def history_roundtrip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end load test: export the histories as JSON and run the report on them."""
    orders, alerts = load_histories(spark, data_dir)
    root = scratch_path(spark, "export")
    paths = write_bulk_history(spark, {ORDERS: orders, ALERTS: alerts}, root)
    return run_report(spark, paths[ORDERS], paths[ALERTS], f"{root}/report").summary()

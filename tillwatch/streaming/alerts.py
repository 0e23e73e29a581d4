"""Streaming jobs that generate rule-based alerts from orders and deduplicate alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, size

from tillwatch.events import ALERTS
from tillwatch.functions.reasons import rule_reasons
from tillwatch.functions.times import encode_time_array, utc_date
from tillwatch.sinks.folders import append_events_once
from tillwatch.sinks.table import id_range_partitions
from tillwatch.sources.folders import read_events
from tillwatch.sources.tables import load_alerts, load_orders
from tillwatch.storage import Folder, scratch_path
from tillwatch.streaming.job import StreamJob, deduplicate_stream, upsert_aggregates
from tillwatch.streaming.replay import StreamReplayer

_ALERT_COLUMNS = ("order_id", "detected", "user_id", "total", "razones")
_ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "total",
    "item_count",
    "created",
    "folder_date",
)


def pass_on_alerts(alerts: DataFrame, path: str) -> StreamJob:
    """Deduplicate alerts, appending each one to a table the first time it is seen."""
    valid_alerts = alerts.select(*_ALERT_COLUMNS).dropna(
        subset=["order_id", "detected"]
    )
    return upsert_aggregates(
        deduplicate_stream(valid_alerts), (), path, id_range_partitions("order_id")
    )


def raise_alerts(
    orders: DataFrame, path: str, history_path: str | None = None
) -> StreamJob:
    """Append an alert for every order row that matches a rule, partitioned by order date.

    ``history_path`` (default ``path/alerts``) may already contain alerts and have other writers.
    It must be on the same file system as ``path``.
    """
    spark, history_path = (
        orders.sparkSession,
        history_path or f"{path}/{ALERTS.live_prefix}",
    )
    Folder(spark, history_path).create()
    alerts = (
        orders.withColumn("razones", rule_reasons(col("total"), col("item_count")))
        .where(size("razones") > 0)
        .withColumns(
            {
                "event_type": lit(ALERTS.event_type),
                "stored_at": current_timestamp(),
                "detected_at": encode_time_array(current_timestamp()),
                "folder_date": coalesce(utc_date("created"), "folder_date"),
            }
        )
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        append_events_once(batch, ALERTS, history_path, f"{path}/batches/{batch_id}")

    writer = alerts.writeStream.foreachBatch(append_batch)
    return StreamJob(
        spark, path, writer, lambda: read_events(spark, ALERTS, history_path)
    )


def stream_dedupe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert stream and emit each alert exactly once, despite duplicate deliveries."""
    replayer = StreamReplayer()
    alerts = replayer.stream(load_alerts(spark, data_dir), *_ALERT_COLUMNS)
    return replayer.run(pass_on_alerts(alerts, scratch_path(spark, "distinct-alerts")))


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders through the amount and item-count rules and return the alerts as stored."""
    replayer = StreamReplayer()
    orders = replayer.stream(load_orders(spark, data_dir), *_ORDER_COLUMNS)
    alerts = replayer.run(raise_alerts(orders, scratch_path(spark, "rule-alerts")))
    return alerts.select(*ALERTS.stored_fields(), "folder_date").drop(
        "storedAt", "detectedAt"
    )

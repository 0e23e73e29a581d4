"""Metrics, rankings and counts updated incrementally from event streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when, window

from tillwatch.functions.amounts import amount_sum, sum_or_zero
from tillwatch.functions.times import (
    DAY,
    HOUR,
    truncate_to_period,
    add_seconds,
    utc_date,
)
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.report import headline
from tillwatch.plans.report.rankings import TOP_N, count_user_alerts, rank_users
from tillwatch.sinks.table import VersionedTable, day_partitions
from tillwatch.sources.tables import load_alerts, load_orders
from tillwatch.storage import scratch_path
from tillwatch.streaming.job import (
    StreamJob,
    deduplicate_stream,
    write_versioned_batches,
    upsert_aggregates,
)
from tillwatch.streaming.replay import StreamReplayer

LATE_THRESHOLD_SECONDS = DAY


def track_summary(orders: DataFrame, alerts: DataFrame, path: str) -> StreamJob:
    """Maintain a one-row table of the five headline metrics and their underlying running totals."""
    increments = union_by_name(
        orders.select(*headline.order_metric_columns()),
        alerts.select(lit(1).alias("alert_rows")),
        deduplicate_stream(alerts.select("order_id")).select(
            lit(1).alias("alerted_ids")
        ),
    )
    metric_names = [*headline.ORDER_METRICS, *headline.ALERT_METRICS]
    agg_exprs = [*headline.figures(), *headline.sum_metrics(*metric_names)]
    table = VersionedTable(
        orders.sparkSession, f"{path}/table", schema=increments.agg(*agg_exprs).schema
    )

    def update_summary(batch: DataFrame, batch_id: int) -> None:
        table.replace(union_by_name(batch, table.read()).agg(*agg_exprs), batch_id)

    def read_result() -> DataFrame:
        return table.read().agg(*headline.figures())

    return write_versioned_batches(
        increments, "update", path, table, update_summary, read_result
    )


def track_top_users(alerts: DataFrame, path: str, top_n: int = TOP_N) -> StreamJob:
    """Maintain a ranking of the top users by alert count.

    Counts never decrease, so only the previous top users and those in the batch are candidates.
    """
    schema = "position int, userId bigint, alertCount bigint"
    table = VersionedTable(alerts.sparkSession, f"{path}/table", schema=schema)

    def update_ranking(batch: DataFrame, batch_id: int) -> None:
        candidates = batch.unionByName(table.read().drop("position"))
        latest_counts = candidates.groupBy("userId").agg(
            F.max("alertCount").alias("alertCount")
        )
        table.replace(rank_users(latest_counts, top_n), batch_id)

    return write_versioned_batches(
        count_user_alerts(alerts), "update", path, table, update_ranking
    )


def track_hours(
    orders: DataFrame, path: str, overdue_seconds: int = LATE_THRESHOLD_SECONDS
) -> StreamJob:
    """Maintain order metrics by creation hour. Late rows count only toward ``overdue_rows``."""
    is_late = (col("stored_at") > add_seconds("created", overdue_seconds)).eqNullSafe(
        True
    )
    total, item_count = (when(~is_late, col(name)) for name in ("total", "item_count"))
    hourly_metrics = (
        orders.where(col("created").isNotNull())
        .groupBy(truncate_to_period("created", HOUR).alias("hour_start"))
        .agg(
            count_if(is_late).alias("overdue_rows"),
            count_if(~is_late).alias("order_rows"),
            amount_sum(total).alias("total_sum"),
            sum_or_zero(item_count).alias("item_sum"),
            F.max(total).alias("max_total"),
        )
    )
    return upsert_aggregates(hourly_metrics, ["hour_start"], path)


def track_reasons(
    alerts: DataFrame, path: str, length: str = "60 minutes", step: str = "15 minutes"
) -> StreamJob:
    """Maintain counts of each exact reason string over sliding windows of detection time."""
    counts = (
        alerts.select("detected", explode("razones").alias("razon"))
        .dropna()
        .groupBy(window("detected", length, step), "razon")
        .agg(count("*").alias("occurrences"))
        .select(col("window.start").alias("window_start"), "razon", "occurrences")
    )
    partition = day_partitions(utc_date("window_start"))
    return upsert_aggregates(counts, ["window_start", "razon"], path, partition)


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order and alert streams and return the five headline metrics."""
    replayer = StreamReplayer()
    orders = replayer.stream(load_orders(spark, data_dir), "total", "item_count")
    alerts = replayer.stream(load_alerts(spark, data_dir), "order_id")
    return replayer.run(track_summary(orders, alerts, scratch_path(spark, "summary")))


def stream_top_users_by_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert stream and return the top ten users by alert count."""
    replayer = StreamReplayer()
    alerts = replayer.stream(load_alerts(spark, data_dir), "user_id")
    return replayer.run(track_top_users(alerts, scratch_path(spark, "top-users")))


def stream_hourly_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders and return hourly metrics, counting events over a day late separately."""
    replayer = StreamReplayer()
    columns = ("created", "stored_at", "total", "item_count")
    orders = replayer.stream(load_orders(spark, data_dir), *columns)
    return replayer.run(track_hours(orders, scratch_path(spark, "hours")))


def stream_reason_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reasons in one-hour windows sliding by 15 minutes to show when a rule starts firing."""
    replayer = StreamReplayer()
    alerts = replayer.stream(load_alerts(spark, data_dir), "detected", "razones")
    return replayer.run(track_reasons(alerts, scratch_path(spark, "reasons")))

"""The five headline metrics: order count, alert count, alerted percentage and two averages.

The metrics describe the raw history. Duplicate and malformed rows are included, and alerts are not
joined to orders, so the percentage can exceed 100. They are derived from *additive metrics*, counts
and sums that can be re-aggregated at any grain, so batch, incremental and streaming jobs share one
definition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tillwatch.functions.amounts import amount_sum, zero_if_null, sum_or_zero
from tillwatch.operators.stacking import union_by_name
from tillwatch.sources.tables import load_histories

ORDER_METRICS = ("order_rows", "total_sum", "total_rows", "item_sum", "item_rows")
ALERT_METRICS = ("alert_rows", "alerted_ids")


def order_metric_columns() -> list[Column]:
    """Return one order row's contribution to each of the ``ORDER_METRICS``."""
    return [
        lit(1).alias("order_rows"),
        col("total").alias("total_sum"),
        col("total").isNotNull().cast("int").alias("total_rows"),
        col("item_count").alias("item_sum"),
        col("item_count").isNotNull().cast("int").alias("item_rows"),
    ]


def aggregate_alerts_by_order(
    alerts: DataFrame, by: Sequence[str] = (), count_col: str | None = None
) -> DataFrame:
    """Compute ``ALERT_METRICS`` per distinct order id. Null ids count as a single id.

    For pre-aggregated alerts, ``count_col`` names the column that holds the row counts.
    """
    return (
        alerts.groupBy(*by, "order_id")
        .agg((F.sum(count_col) if count_col else count("*")).alias("alert_rows"))
        .select(*by, "alert_rows", lit(1).alias("alerted_ids"))
    )


def sum_metrics(*metric_names: str) -> list[Column]:
    """Return a sum expression for each additive metric, preserving its column name."""
    return [
        (amount_sum if name == "total_sum" else sum_or_zero)(name).alias(name)
        for name in metric_names
    ]


def figures() -> list[Column]:
    """Return expressions that aggregate the additive metrics into the five headline metrics."""
    order_rows = sum_or_zero("order_rows")
    # Dividing a decimal(38,2) rounds half-up to six places, matching avg() on amounts.
    mean_total = try_divide(
        amount_sum("total_sum").cast("decimal(38,2)"), F.sum("total_rows")
    )
    mean_items = try_divide(F.sum("item_sum"), F.sum("item_rows"))
    alerted_share = try_divide(F.sum("alerted_ids"), order_rows)
    return [
        order_rows.alias("totalOrders"),
        sum_or_zero("alert_rows").alias("totalAlerts"),
        _round_metric(alerted_share * 100.0).alias("percentageOrdersWithAlerts"),
        _round_metric(mean_total).alias("averageOrderTotal"),
        _round_metric(mean_items).alias("averageItemCount"),
    ]


def compute_headline_metrics(
    orders: DataFrame, alerts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the headline metrics per group, or as exactly one row, scanning each input once."""
    additive_metrics = union_by_name(
        orders.select(*by, *order_metric_columns()),
        aggregate_alerts_by_order(alerts, by),
    )
    return additive_metrics.groupBy(*by).agg(*figures())


def _round_metric(metric: Column) -> Column:
    return F.round(zero_if_null(metric.cast("double")), 2)


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five headline metrics for the full history."""
    return compute_headline_metrics(*load_histories(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five headline metrics for each date partition."""
    return compute_headline_metrics(
        *load_histories(spark, data_dir), by=["folder_date"]
    )

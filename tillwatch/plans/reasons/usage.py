"""Alert frequency and monetary exposure per reason. Reason texts are matched exactly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    when,
)

from tillwatch.functions.amounts import amount_sum
from tillwatch.functions.times import week_start
from tillwatch.operators.skew import salted_join
from tillwatch.plans.orders import get_order_reasons
from tillwatch.sources.tables import load_alerts


def compute_weekly_reason_trends(alerts: DataFrame) -> DataFrame:
    """Compute each reason's weekly alert count, share of alerts and previous week's count."""
    alerts_with_week = alerts.withColumn("week_start", week_start("folder_date"))
    weekly_totals = alerts_with_week.groupBy("week_start").agg(
        count("*").alias("week_rows")
    )
    reason_counts = (
        alerts_with_week.select(
            "week_start", explode(array_distinct("razones")).alias("razon")
        )
        .dropna()
        .groupBy("week_start", "razon")
        .agg(count("*").alias("alert_rows"))
    )
    reason_window = Window.partitionBy("razon").orderBy("week_start")
    last_seen = lag("week_start").over(reason_window)
    seen_last_week = last_seen == date_sub("week_start", 7)
    previous_rows = when(seen_last_week, lag("alert_rows").over(reason_window))
    # Safe to broadcast: only 52 small rows per year.
    return reason_counts.join(broadcast(weekly_totals), "week_start").select(
        "week_start",
        "razon",
        "alert_rows",
        (col("alert_rows") / col("week_rows")).alias("share"),
        previous_rows.otherwise(0).alias("previous_rows"),
        last_seen.isNull().alias("is_new"),
    )


def compute_exposure(alerts: DataFrame) -> DataFrame:
    """Compute order counts and amounts per reason, overall and for single-reason orders."""
    reasons = get_order_reasons(alerts)
    amounts = alerts.groupBy("order_id").agg(F.max("total").alias("amount"))
    sole_reason_flags = reasons.groupBy("order_id").agg(
        (count("*") == 1).alias("is_sole")
    )
    return (
        salted_join(
            reasons, sole_reason_flags.join(amounts, "order_id"), ["order_id"], "inner"
        )
        .groupBy("razon")
        .agg(
            count("*").alias("order_count"),
            amount_sum("amount").alias("amount"),
            count_if("is_sole").alias("sole_orders"),
            amount_sum(when(col("is_sole"), col("amount"))).alias("sole_amount"),
        )
    )


def reason_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week trend for each reason and flag new reasons."""
    return compute_weekly_reason_trends(load_alerts(spark, data_dir))


def reason_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount flagged by each reason and the portion flagged by that reason alone."""
    return compute_exposure(load_alerts(spark, data_dir))

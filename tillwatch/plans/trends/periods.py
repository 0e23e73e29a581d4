"""Volumes, revenue and exact distinct counts over calendar periods and rolling windows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofmonth,
    explode,
    lit,
    month,
    struct,
    year,
)

from tillwatch.functions.amounts import amount_sum, sum_or_zero
from tillwatch.functions.times import date_sequence
from tillwatch.operators.distinct import aggregate_by_period
from tillwatch.operators.stacking import union_by_name
from tillwatch.sources.tables import load_histories

WINDOW_DAYS = 7

# Ordered from coarsest to finest grain: each level adds one date part to the previous level.
ROLLUP_LEVELS = ("all", "year", "month", "day")


def roll_up_calendar(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Roll up metrics by day, month and year of the partition date, plus a grand total row."""
    periods = array(*map(_calendar_period, ROLLUP_LEVELS))
    distinct_counts = {"order_count": "order_id", "user_count": "user_id"}
    facts = union_by_name(
        aggregate_by_period(
            orders, periods, distinct_counts, order_rows=lit(1), total_sum=col("total")
        ),
        _count_daily_alerts(alerts).withColumn("period", explode(periods)),
        # Emit the grand total row even when the history is empty.
        orders.sparkSession.range(0, 1, 1, 1).select(
            _calendar_period("all").alias("period")
        ),
    )
    metrics = _sum_columns("order_rows", "alert_rows", "order_count", "user_count")
    rolled_up = facts.groupBy("period").agg(
        *metrics, amount_sum("total_sum").alias("total_sum")
    )
    return rolled_up.select("period.*", "*").drop("period")


def compute_rolling_metrics(
    orders: DataFrame, alerts: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute metrics over the ``window_days`` calendar days ending on each partition date."""
    window_end_dates = date_sequence("folder_date", window_days)
    # A day's users span many bitmap words. This narrow scan is cheaper than copying sums with each.
    daily_orders = orders.groupBy("folder_date").agg(
        count("*").alias("order_rows"), F.sum("total").alias("total_sum")
    )
    facts = union_by_name(
        union_by_name(daily_orders, _count_daily_alerts(alerts)).withColumn(
            "period", explode(window_end_dates)
        ),
        aggregate_by_period(orders, window_end_dates, {"active_users": "user_id"}),
        aggregate_by_period(alerts, window_end_dates, {"alerted_users": "user_id"}),
    )
    rolling_metrics = facts.groupBy("period").agg(
        F.max("folder_date").alias("folder_date"),
        *_sum_columns("order_rows", "alert_rows"),
        amount_sum("total_sum").alias("total_sum"),
        *_sum_columns("active_users", "alerted_users"),
    )
    return rolling_metrics.where(col("period") == col("folder_date")).drop("period")


def _calendar_period(level: str) -> Column:
    """Return the period containing ``folder_date`` at ``level``. Finer date parts are null."""
    extractors = {"year": year, "month": month, "day": dayofmonth}
    included_levels = ROLLUP_LEVELS[: ROLLUP_LEVELS.index(level) + 1]
    date_parts = [
        (
            extract("folder_date") if name in included_levels else lit(None).cast("int")
        ).alias(name)
        for name, extract in extractors.items()
    ]
    return struct(lit(level).alias("level"), *date_parts)


def _count_daily_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("folder_date").agg(count("*").alias("alert_rows"))


def _sum_columns(*names: str) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in names]


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers, revenue and alerts by day, month, year and overall, in one table."""
    return roll_up_calendar(*load_histories(spark, data_dir))


def rolling_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven-day rolling metrics for orders, revenue, buyers, alerts and alerted users."""
    return compute_rolling_metrics(*load_histories(spark, data_dir))

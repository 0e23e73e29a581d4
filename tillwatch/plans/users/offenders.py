"""Frequently alerted users, by alert count, consecutive-day streak and alert rate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    lit,
    try_divide,
    when,
)

from tillwatch.operators.sequences import Sequences, group_sum, row_number, running_sum
from tillwatch.operators.skew import salted_join
from tillwatch.plans.orders import count_alerted_orders_by_user
from tillwatch.sources.tables import load_alerts, load_histories
from tillwatch.storage import materialize

MIN_STREAK_DAYS = 2
MIN_PRIOR_ORDERS = 5


def compute_alert_concentration(alerts: DataFrame) -> DataFrame:
    """Rank users by alert count, with the cumulative share. Null ids count as a single user."""
    counts = alerts.groupBy("user_id").agg(count("*").alias("alert_count"))
    ranked = Sequences.of(
        counts.withColumn("fewness", -col("alert_count")), [], ["fewness", "user_id"]
    ).measure(
        position=row_number(),
        cumulative_alerts=running_sum("alert_count"),
        all_alerts=group_sum("alert_count"),
    )
    share = col("cumulative_alerts") / col("all_alerts")
    return ranked.rows.withColumn("cumulative_share", share).drop(
        "fewness", "all_alerts"
    )


def find_streaks(alerts: DataFrame, min_days: int = MIN_STREAK_DAYS) -> DataFrame:
    """Find the maximal runs of consecutive day partitions in which a user has an alert."""
    user_day_key = ["user_id", "folder_date"]
    alerts = alerts.where(col("user_id").isNotNull()).select(*user_day_key, "order_id")
    # A user's window has at most one row per day. Date minus rank is constant within a streak.
    day_rank = F.row_number().over(Window.partitionBy("user_id").orderBy("folder_date"))
    streak_window = Window.partitionBy("user_id", "streak")
    streak_days = (
        alerts.select(*user_day_key)
        .distinct()
        .withColumn("streak", date_sub("folder_date", day_rank))
        .select(
            *user_day_key,
            F.min("folder_date").over(streak_window).alias("first_date"),
            F.max("folder_date").over(streak_window).alias("last_date"),
            count("*").over(streak_window).cast("int").alias("day_count"),
        )
        .where(col("day_count") >= min_days)
    )
    return (
        salted_join(alerts, streak_days, user_day_key, "inner")
        .groupBy("user_id", "first_date", "last_date", "day_count")
        .agg(
            count("*").alias("alert_rows"),
            count_distinct("order_id").alias("alerted_orders"),
        )
    )


def smooth_alert_rates(
    orders: DataFrame, alerts: DataFrame, min_prior_orders: int = MIN_PRIOR_ORDERS
) -> DataFrame:
    """Shrink each user's alert rate towards a beta prior, fitted by the method of moments.

    ``prior_weight`` is the prior's effective sample size in orders. If users differ by no more
    than sampling noise, it is null and every user gets the prior rate.
    """
    users = materialize(count_alerted_orders_by_user(orders, alerts))
    n = col("order_count").cast("double")
    k = col("alerted_orders").cast("double")
    mean = avg(k / n)
    second_moment = avg(try_divide(k * (k - 1), n * (n - 1)))
    variance = second_moment - mean * mean
    prior = users.where(n >= min_prior_orders).agg(
        mean, when(variance > 0, (mean - second_moment) / variance)
    )
    rate, weight = (lit(value).cast("double") for value in prior.first())
    return users.withColumns(
        {
            "prior_rate": rate,
            "prior_weight": weight,
            "smoothed_rate": coalesce((k + weight * rate) / (n + weight), rate),
        }
    )


def user_alert_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all alerted users to show how concentrated alerts are among the top users."""
    return compute_alert_concentration(load_alerts(spark, data_dir))


def user_alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeat offenders: users with alerts on consecutive days."""
    return find_streaks(load_alerts(spark, data_dir))


def smoothed_user_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's alert rate, smoothed so small samples do not dominate the ranking."""
    return smooth_alert_rates(*load_histories(spark, data_dir))

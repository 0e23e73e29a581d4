"""Survival analysis of the time to a buyer's next order, with and without an alert."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    product,
)

from tillwatch.operators.skew import find_hot_keys
from tillwatch.plans.orders import mark_alerted
from tillwatch.sources.tables import load_histories


def compute_return_intervals(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """For each day on which a user placed a new order, compute the days until the next such day.

    If the user has not ``returned``, the interval is right-censored at the history's last day.
    """
    valid_orders = orders.select("user_id", "order_id", "folder_date").dropna()
    order_days = valid_orders.groupBy("user_id", "order_id").agg(
        F.min("folder_date").alias("day")
    )
    # Even for a hot user, the window holds only one row per day.
    user_window = Window.partitionBy("user_id").orderBy("day")
    next_day = lead("day").over(user_window)
    last_day = orders.agg(F.max("folder_date")).scalar()
    return (
        mark_alerted(order_days, alerts, find_hot_keys(valid_orders, ["order_id"]))
        .groupBy("user_id", "day")
        .agg(bool_or("alerted").alias("alerted"))
        .select(
            lag("day").over(user_window).isNull().alias("first_visit"),
            "alerted",
            datediff(coalesce(next_day, last_day), "day").alias("wait_days"),
            next_day.isNotNull().alias("returned"),
        )
    )


def estimate_return_curves(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves of the repeat visit rate, accounting for censored intervals."""
    curve_window = Window.partitionBy("first_visit", "alerted")
    visits = col("returned_visits") + col("open_visits")
    conditional_survival = 1 - col("returned_visits") / col("waiting_visits")
    return (
        compute_return_intervals(orders, alerts)
        .groupBy("first_visit", "alerted", "wait_days")
        .agg(
            count_if("returned").alias("returned_visits"),
            count_if(~col("returned")).alias("open_visits"),
        )
        .withColumn(
            "waiting_visits",
            F.sum(visits).over(curve_window.orderBy(desc("wait_days"))),
        )
        .select(
            "first_visit",
            "alerted",
            "wait_days",
            "waiting_visits",
            "returned_visits",
            "open_visits",
            (
                1
                - product(conditional_survival).over(curve_window.orderBy("wait_days"))
            ).alias("return_share"),
        )
    )


def buyer_return_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to next order after days with or without an alert, allowing for censoring."""
    return estimate_return_curves(*load_histories(spark, data_dir))

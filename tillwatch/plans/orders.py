"""Build order-level datasets from stored events, which may include duplicates and updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, struct

from tillwatch.operators.skew import HotKeys, find_hot_keys, salted_join

USER_KEY = ("user_id",)
ORDER_KEY = ("order_id",)

# Sort key for an order's events; the event that sorts last is the latest version.
VERSION_ORDER = ("stored_at", "total", "item_count", "user_id", "created")
CURRENT_ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "total",
    "item_count",
    "created",
    "stored_at",
)


def get_latest_versions(
    orders: DataFrame, version_order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return one row per order id with the ``version_order`` columns of its latest version."""
    return (
        orders.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(struct(*version_order)).alias("latest"))
        .select("order_id", "latest.*")
    )


def get_purchases(orders: DataFrame) -> DataFrame:
    """Return the maximum ``total`` and earliest ``created`` per user and order id.

    Orders with no user id, order id or timestamp are dropped because they cannot be placed in a
    user's timeline.
    """
    return (
        orders.where(col("user_id").isNotNull() & col("order_id").isNotNull())
        .groupBy("user_id", "order_id")
        .agg(F.max("total").alias("total"), F.min("created").alias("created"))
        .where(col("created").isNotNull())
    )


def get_earliest_timestamps(events: DataFrame, time_col: str) -> DataFrame:
    """Return the earliest non-null ``time_col`` (``created`` or ``detected``) per order id."""
    keyed_events = events.where(col("order_id").isNotNull())
    return (
        keyed_events.groupBy("order_id").agg(F.min(time_col).alias(time_col)).dropna()
    )


def find_hot_orders(orders: DataFrame) -> HotKeys:
    """Find hot keys among the non-null order ids."""
    return find_hot_keys(orders.where(col("order_id").isNotNull()), ORDER_KEY)


def aggregate_orders(orders: DataFrame, hot: HotKeys, *agg_exprs: Column) -> DataFrame:
    """Aggregate by non-null order id, handling hot keys separately to bound task size."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(*agg_exprs)

    keyed_orders = orders.where(col("order_id").isNotNull())
    return hot.route(keyed_orders, ORDER_KEY, usual=aggregate, hot=aggregate)


def get_max_order_sizes(orders: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return each order's maximum ``total`` and ``item_count``, the most a rule could have seen."""
    max_exprs = (F.max(name).alias(name) for name in ("total", "item_count"))
    return aggregate_orders(
        orders, find_hot_orders(orders) if hot is None else hot, *max_exprs
    )


def get_alerted_order_ids(alerts: DataFrame) -> DataFrame:
    """Return the distinct non-null order ids referenced by alerts."""
    return alerts.select("order_id").where(col("order_id").isNotNull()).distinct()


def mark_alerted(
    df: DataFrame, alerts: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add an ``alerted`` flag, true if the order has an alert. See ``salted_join`` for ``hot``."""
    alert_flags = get_alerted_order_ids(alerts).withColumn("alerted", lit(True))
    if hot is None:
        hot = find_hot_keys(df, ORDER_KEY)
    joined = salted_join(df, alert_flags, ORDER_KEY, hot=hot, tasks=hot.tasks)
    return joined.withColumn("alerted", col("alerted").isNotNull())


def get_order_reasons(alerts: DataFrame) -> DataFrame:
    """Return the distinct pairs of order id and reason (``razon``) across all alerts."""
    return (
        alerts.select("order_id", explode("razones").alias("razon")).dropna().distinct()
    )


def count_alerted_orders_by_user(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count each user's distinct orders (``order_count``) and how many of them have alerts."""
    user_orders = orders.select("user_id", "order_id").dropna()
    hot = find_hot_keys(user_orders, ORDER_KEY)
    deduped = hot.route(
        user_orders, ORDER_KEY, usual=DataFrame.distinct, hot=DataFrame.distinct
    )
    return (
        mark_alerted(deduped, alerts, hot)
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"), count_if("alerted").alias("alerted_orders")
        )
    )

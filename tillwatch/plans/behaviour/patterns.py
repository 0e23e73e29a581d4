"""Detect suspicious orders by comparing them with the same user's other orders."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillwatch.functions.amounts import AMOUNT_TYPE, amount_sum
from tillwatch.functions.reasons import AMOUNT_LIMIT
from tillwatch.functions.times import MINUTE, seconds_between, utc_date
from tillwatch.operators.percentiles import with_hot_median, with_median
from tillwatch.operators.sequences import Sequences, previous_non_null
from tillwatch.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    aggregate_by_key,
    find_hot_keys,
)
from tillwatch.plans.orders import USER_KEY, mark_alerted, get_purchases
from tillwatch.sources.tables import load_histories, load_orders
from tillwatch.storage import materialize

RESUBMIT_SECONDS = MINUTE
NEAR_LIMIT_MIN_TOTAL = 400
MIN_SPLIT_ORDERS = 2
MIN_ORDERS_FOR_BASELINE = 10
OUTLIER_DEVIATIONS = 10


def find_double_submissions(
    orders: DataFrame, max_gap_seconds: int = RESUBMIT_SECONDS
) -> DataFrame:
    """Return orders placed within ``max_gap_seconds`` after one with the same user and total."""

    def with_previous_order(
        df: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        paid_orders = get_purchases(df).where(col("total") > 0)
        sequences = Sequences.of(
            paid_orders, ["user_id", "total"], ["created", "order_id"], hot_keys
        ).measure(
            previous_order_id=previous_non_null(col("order_id")),
            previous_created=previous_non_null(col("created")),
        )
        return sequences.rows

    return (
        find_hot_keys(orders, USER_KEY)
        .route(
            orders,
            USER_KEY,
            usual=partial(with_previous_order, hot_keys=NO_HOT_KEYS),
            hot=with_previous_order,
        )
        .withColumn("gap_seconds", seconds_between("previous_created", "created"))
        .where(col("gap_seconds") <= max_gap_seconds)
        .drop("previous_created")
    )


def find_split_purchases(
    orders: DataFrame,
    alerts: DataFrame,
    min_total: int = NEAR_LIMIT_MIN_TOTAL,
    max_total: int = AMOUNT_LIMIT,
    min_orders: int = MIN_SPLIT_ORDERS,
) -> DataFrame:
    """Return user-days with at least ``min_orders`` orders from ``min_total`` to ``max_total``."""
    near_limit_orders = get_purchases(orders).where(
        col("total").between(min_total, max_total)
    )
    return (
        mark_alerted(near_limit_orders, alerts, find_hot_keys(orders, ["order_id"]))
        .groupBy("user_id", utc_date("created").alias("created_date"))
        .agg(
            count("*").alias("order_count"),
            amount_sum("total").alias("amount"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
            count_if("alerted").alias("alerted_orders"),
        )
        .where(col("order_count") >= min_orders)
    )


def find_spend_outliers(
    orders: DataFrame,
    alerts: DataFrame,
    num_deviations: int = OUTLIER_DEVIATIONS,
    min_orders: int = MIN_ORDERS_FOR_BASELINE,
) -> DataFrame:
    """Return orders over ``num_deviations`` median absolute deviations above the user's median."""
    total = col("total")
    median = col("median_total")
    mad = col("median_deviation")
    order_key = ["user_id", "order_id"]
    max_total = F.max(total).alias("total")

    def filter_outliers(
        add_median: Callable[..., DataFrame], totals: DataFrame
    ) -> DataFrame:
        abs_deviations = (
            add_median(totals, USER_KEY, "total", "median_total")
            .where(col("group_rows") >= min_orders)
            .withColumn("distance", F.abs(total - median))
            .drop("group_rows")
        )
        return (
            add_median(abs_deviations, USER_KEY, "distance", "median_deviation")
            .where((mad > 0) & (total > median + mad * num_deviations))
            .withColumn("median_deviation", mad.cast(AMOUNT_TYPE))
        )

    def process_regular_users(df: DataFrame) -> DataFrame:
        return filter_outliers(with_median, df.groupBy(*order_key).agg(max_total))

    def process_hot_users(df: DataFrame) -> DataFrame:
        return filter_outliers(
            with_hot_median, materialize(aggregate_by_key(df, order_key, max_total))
        )

    order_totals = orders.select("user_id", "order_id", "total").dropna()
    outliers = find_hot_keys(orders, USER_KEY).route(
        order_totals, USER_KEY, process_regular_users, process_hot_users
    )
    return mark_alerted(outliers, alerts, find_hot_keys(orders, ["order_id"])).select(
        "user_id", "order_id", "total", "median_total", "median_deviation", "alerted"
    )


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases resubmitted within a minute under a new id, which double-charges the buyer."""
    return find_double_submissions(load_orders(spark, data_dir))


def split_orders_under_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who evade the amount rule with several same-day orders just under its limit."""
    return find_split_purchases(*load_histories(spark, data_dir))


def user_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders far above the user's typical spend, which a fixed limit would miss."""
    return find_spend_outliers(*load_histories(spark, data_dir))

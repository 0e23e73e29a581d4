"""Mix and rate decomposition of week-over-week changes in the alert rate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    try_divide,
    when,
)

from tillwatch.functions.amounts import sum_or_zero
from tillwatch.functions.reasons import AMOUNT_LIMIT, ITEM_LIMIT
from tillwatch.functions.times import week_start
from tillwatch.plans.orders import aggregate_orders, find_hot_orders, mark_alerted
from tillwatch.sources.tables import load_histories


def count_segments(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count distinct ``orders`` and ``alerted`` orders by first-seen week and matching rules."""
    is_high_amount = F.max("total") > AMOUNT_LIMIT
    has_many_items = F.max("item_count") >= ITEM_LIMIT
    segment = (
        when(is_high_amount & has_many_items, "both")
        .when(is_high_amount, "amount")
        .when(has_many_items, "items")
    )
    hot_keys = find_hot_orders(orders)
    distinct_orders = aggregate_orders(
        orders,
        hot_keys,
        week_start(F.min("folder_date")).alias("week_start"),
        segment.otherwise("neither").alias("segment"),
    )
    return (
        mark_alerted(distinct_orders, alerts, hot_keys)
        .groupBy("week_start", "segment")
        .agg(count("*").alias("orders"), count_if("alerted").alias("alerted"))
    )


def decompose_alert_rate_changes(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Decompose each week's change in alert rate into mix and rate effects per segment.

    ``mix_points`` measures the effect of the change in the segment's share of orders, and
    ``rate_points`` that of the change in its own alert rate. Each change is weighted by the other
    factor's two-week mean (Kitagawa decomposition), so the effects sum to the week's change in
    percentage points with no residual.
    """
    lag_days = col("lag")
    week_over_week = (
        count_segments(orders, alerts)
        .withColumn("lag", explode(lit([0, 7])))
        .groupBy(date_add("week_start", lag_days).alias("week_start"), "segment")
        .agg(
            sum_or_zero(when(lag_days == 0, col("orders"))).alias("order_count"),
            sum_or_zero(when(lag_days == 0, col("alerted"))).alias("alerted_orders"),
            sum_or_zero(when(lag_days > 0, col("orders"))).alias("previous_orders"),
            sum_or_zero(when(lag_days > 0, col("alerted"))).alias("previous_alerted"),
        )
    )
    week_window = Window.partitionBy("week_start")
    shares = {
        "share": try_divide("order_count", F.sum("order_count").over(week_window)),
        "share_before": try_divide(
            "previous_orders", F.sum("previous_orders").over(week_window)
        ),
    }
    share, previous_share = map(col, shares)
    rates = (
        try_divide("alerted_orders", "order_count"),
        try_divide("previous_alerted", "previous_orders"),
    )
    # If a segment is missing in one week, fall back to its rate in the other week.
    rate = coalesce(*rates)
    previous_rate = coalesce(*reversed(rates))
    return (
        week_over_week.withColumns(shares)
        .dropna(subset=list(shares))
        .withColumn(
            "mix_points", 100 * (share - previous_share) * (rate + previous_rate) / 2
        )
        .withColumn(
            "rate_points", 100 * (rate - previous_rate) * (share + previous_share) / 2
        )
        .drop(*shares)
    )


def alert_share_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute weekly alert rate changes to shifts in order risk mix or alerting strictness."""
    return decompose_alert_rate_changes(*load_histories(spark, data_dir))

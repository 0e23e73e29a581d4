"""Hour-of-week alert profiles and hourly spike detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    timestamp_seconds,
    try_divide,
    weekday,
)

from tillwatch.events import filter_with_event_time
from tillwatch.functions.amounts import amount_sum, zero_if_null
from tillwatch.functions.times import HOUR, period_index, utc_date, utc_hour
from tillwatch.operators.skew import NO_HOT_KEYS
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.orders import get_earliest_timestamps, mark_alerted
from tillwatch.sources.tables import load_histories

HOURS_PER_WEEK = 7 * 24

# An hour is a spike if its alert rate exceeds SPIKE_FACTOR times the trailing week's rate,
# provided both the hour and the baseline meet their minimum order counts.
SPIKE_FACTOR = 3
MIN_SPIKE_ALERTS = 5
MIN_BASELINE_ORDERS = 100


def profile_hours_of_week(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute order row counts and alert rates for all 168 hours of the week (Monday = 1)."""
    orders_with_hour = filter_with_event_time(
        mark_alerted(orders, alerts), "created"
    ).select(
        (weekday(utc_date("created")) + 1).alias("weekday"),
        utc_hour("created").alias("hour"),
        "total",
        "alerted",
    )
    hour_of_week = col("id")
    hour_spine = orders.sparkSession.range(HOURS_PER_WEEK, numPartitions=1).select(
        (floor(hour_of_week / 24) + 1).cast("int").alias("weekday"),
        (hour_of_week % 24).cast("int").alias("hour"),
    )
    return (
        union_by_name(orders_with_hour, hour_spine)
        .groupBy("weekday", "hour")
        .agg(
            count("alerted").alias("order_rows"),
            count_if("alerted").alias("alerted_rows"),
            try_divide(count_if("alerted"), count("alerted")).alias("alert_share"),
            amount_sum("total").alias("total_sum"),
        )
    )


def find_spikes(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Flag spikes by comparing each hour's alert rate with that of the preceding 168 hours."""
    hourly_counts = (
        mark_alerted(get_earliest_timestamps(orders, "created"), alerts, NO_HOT_KEYS)
        .groupBy(period_index("created", HOUR).alias("hour"))
        .agg(
            count("*").alias("order_count"), count_if("alerted").alias("alerted_orders")
        )
    )
    # Replicate each hour into the next 168-hour block so the window can be partitioned by block.
    block_index = floor(col("hour") / HOURS_PER_WEEK)
    baseline_window = (
        Window.partitionBy("block").orderBy("hour").rangeBetween(-HOURS_PER_WEEK, -1)
    )
    order_count, alerted_orders, baseline_orders, baseline_alerted = (
        col(name).cast("decimal(18,0)")
        for name in (
            "order_count",
            "alerted_orders",
            "baseline_orders",
            "baseline_alerted",
        )
    )
    is_spike = (
        (alerted_orders >= MIN_SPIKE_ALERTS)
        & (baseline_orders >= MIN_BASELINE_ORDERS)
        & (
            alerted_orders * baseline_orders
            > baseline_alerted * order_count * SPIKE_FACTOR
        )
    )
    return (
        hourly_counts.withColumn("block", explode(array(block_index, block_index + 1)))
        .withColumn(
            "baseline_orders", zero_if_null(F.sum("order_count").over(baseline_window))
        )
        .withColumn(
            "baseline_alerted",
            zero_if_null(F.sum("alerted_orders").over(baseline_window)),
        )
        .where(col("block") == block_index)
        .select(timestamp_seconds(col("hour") * HOUR).alias("hour_start"), "*")
        .withColumn("is_spike", is_spike)
        .drop("hour", "block")
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume and alert rate by weekday and hour, for staffing the risk team."""
    return profile_hours_of_week(*load_histories(spark, data_dir))


def hourly_alert_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly spikes in the alert rate, which may indicate an attack or a faulty rule."""
    return find_spikes(*load_histories(spark, data_dir))

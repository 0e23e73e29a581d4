"""Daily rankings of users and orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    date_sub,
    desc,
    lag,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillwatch.operators.ranking import top_k_per_group
from tillwatch.operators.sequences import Sequences, row_number
from tillwatch.operators.skew import NO_HOT_KEYS, find_hot_keys
from tillwatch.plans.orders import mark_alerted
from tillwatch.plans.report.rankings import TOP_N
from tillwatch.sources.tables import load_alerts, load_histories

BUCKETS_PER_RANK = 10


def rank_users_by_day(alerts: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each day's most alerted users with their previous-day rank, even outside the top N."""
    counts = (
        alerts.groupBy("folder_date", "user_id")
        .agg(count("*").alias("alert_count"))
        .withColumn("fewness", -col("alert_count"))
    )
    hot_dates = find_hot_keys(alerts, ["folder_date"])
    daily_sequences = Sequences.of(
        counts, ["folder_date"], ["fewness", "user_id"], hot_dates
    )
    user_window = Window.partitionBy("user_id").orderBy("folder_date")
    was_alerted_yesterday = lag("folder_date").over(user_window) == date_sub(
        "folder_date", 1
    )
    previous_position = when(was_alerted_yesterday, lag("position").over(user_window))
    return (
        daily_sequences.measure(position=row_number())
        .rows.withColumn("previous", previous_position)
        .where(col("position") <= top_n)
        .select(
            "folder_date",
            col("position").cast("int"),
            "user_id",
            "alert_count",
            col("previous").alias("previous_position"),
        )
    )


def rank_orders_by_day(
    orders: DataFrame, alerts: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return each day's top distinct orders, ranked by their maximum total on that day."""
    greatest_total_first = struct(
        (-col("total")).alias("negated_total"), col("user_id").isNull(), "user_id"
    )
    distinct_orders = (
        _select_top_candidates(orders.dropna(subset=["order_id", "total"]), top_n)
        .groupBy("folder_date", "order_id")
        .agg(F.min(greatest_total_first).alias("best"))
        .withColumns(
            {"total": -col("best.negated_total"), "user_id": col("best.user_id")}
        )
    )
    sort_keys = [desc("total"), asc("order_id")]
    top_orders = top_k_per_group(distinct_orders, ["folder_date"], sort_keys, top_n)
    return mark_alerted(top_orders, alerts, NO_HOT_KEYS).select(
        "folder_date", "position", "order_id", "user_id", "total", "alerted"
    )


def _select_top_candidates(orders: DataFrame, top_n: int) -> DataFrame:
    """Prefilter each day's top-N candidates to avoid shuffling the full history.

    Order ids are hashed into buckets. Buckets hold disjoint sets of orders, so a day's
    ``top_n``-th highest bucket maximum is a lower bound on the totals in its top N.
    """
    bucket = pmod(xxhash64("order_id"), lit(BUCKETS_PER_RANK * top_n))
    bucket_maxima = orders.groupBy("folder_date", bucket).agg(
        F.max("total").alias("needed")
    )
    top_buckets = top_k_per_group(
        bucket_maxima, ["folder_date"], [desc("needed")], top_n
    )
    thresholds = top_buckets.where(col("position") == top_n).select(
        "folder_date", "needed"
    )
    # Safe to broadcast: at most one small row per date partition.
    with_thresholds = orders.join(broadcast(thresholds), "folder_date", "left")
    return with_thresholds.where(
        col("needed").isNull() | (col("total") >= col("needed"))
    )


def daily_top_users_by_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most alerted users with their previous-day rank."""
    return rank_users_by_day(load_alerts(spark, data_dir))


def daily_highest_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten largest orders with their alert status."""
    return rank_orders_by_day(*load_histories(spark, data_dir))

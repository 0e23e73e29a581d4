"""User, order and reason rankings. Duplicates are included, and null user ids count as one user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode, lit

from tillwatch.operators.ranking import largest_first, top_k
from tillwatch.operators.sequences import Sequences, row_number
from tillwatch.sources.tables import load_alerts, load_orders

TOP_N = 10

# The primary sort column for each ranking, followed by its tie-breakers.
USER_RANKING = ("alertCount", "userId")
ORDER_RANKING = ("total", "orderId", "userId", "createdAt")
REASON_RANKING = ("count", "razon")


def count_user_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(col("user_id").alias("userId")).agg(
        count("*").alias("alertCount")
    )


def rank_users(user_counts: DataFrame, top_n: int = TOP_N) -> DataFrame:
    return top_k(user_counts, largest_first(*USER_RANKING), top_n)


def rank_order_totals(orders: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top order rows by total, breaking ties on all output columns for determinism."""
    projected = orders.select("order_id", "user_id", "total", "created")
    sort_keys = largest_first(*ORDER_RANKING)
    return top_k(
        projected.toDF("orderId", "userId", "total", "createdAt"), sort_keys, top_n
    )


def filter_top_orders(orders: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Keep the order rows whose total is among the ``top_n`` highest, including ties.

    Computing the threshold reads one column. Predicate pushdown then lets a Parquet scan skip
    nearly all data in the other columns.
    """
    totals = orders.select("total").orderBy(desc("total"))
    threshold_row = totals.limit(top_n).offset(top_n - 1).first()
    if threshold_row is None or threshold_row.total is None:
        return orders
    return orders.where(col("total") >= lit(threshold_row.total))


def count_reasons(alerts: DataFrame) -> DataFrame:
    """Count occurrences of each exact reason text, including duplicates within an alert."""
    return (
        alerts.select(explode("razones").alias("razon"))
        .dropna()
        .groupBy("razon")
        .count()
    )


def rank_reasons(alerts: DataFrame) -> DataFrame:
    """Rank all reasons by descending frequency. They are free text, so cardinality is high."""
    counts = count_reasons(alerts).withColumn("rarity", -col("count"))
    ranked = Sequences.of(counts, [], ["rarity", "razon"]).measure(
        position=row_number()
    )
    return ranked.rows.select("razon", "count", "position")


def top_users_by_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most alerts."""
    return rank_users(count_user_alerts(load_alerts(spark, data_dir)))


def highest_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten order events with the highest totals."""
    return rank_order_totals(filter_top_orders(load_orders(spark, data_dir)))


def alert_reason_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of each alert reason, ranked by descending frequency."""
    return rank_reasons(load_alerts(spark, data_dir))

"""Reconcile alerts with the orders they reference, a check the report does not perform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.amounts import zero_if_null, percent, sum_or_zero
from tillwatch.operators.skew import NO_HOT_KEYS, find_hot_keys, salted_join
from tillwatch.plans.orders import get_alerted_order_ids
from tillwatch.sources.tables import load_histories
from tillwatch.storage import materialize


def find_mismatches(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find alerts that match no stored order version. ``problem`` is the first failed check."""
    # Structs make the join keys null-safe, so a null user id or total can still match.
    match_keys = {"user": struct("user_id"), "amount": struct("total")}
    orders = orders.select("order_id", "user_id", "total", "created")
    alerted_orders = materialize(
        salted_join(orders, get_alerted_order_ids(alerts), ["order_id"], "semi")
    )
    alerted_orders = alerted_orders.withColumns(match_keys)
    alerts = alerts.withColumns(match_keys)

    hot_orders = find_hot_keys(alerts, ["order_id"])
    creation_times = alerted_orders.groupBy("order_id").agg(
        F.min("created").alias("created")
    )
    joined = salted_join(
        alerts, creation_times.withColumn("found", lit(1)), ["order_id"], hot=hot_orders
    )
    for name in match_keys:
        join_key = ["order_id", name]
        stored_values = (
            alerted_orders.select(*join_key)
            .distinct()
            .withColumn(f"{name}_found", lit(1))
        )
        hot = find_hot_keys(alerts, join_key) if hot_orders else NO_HOT_KEYS
        joined = salted_join(joined, stored_values, join_key, hot=hot)

    problem = (
        when(col("order_id").isNull(), "no_order_id")
        .when(col("found").isNull(), "order_missing")
        .when(col("user_found").isNull(), "user_differs")
        .when(col("amount_found").isNull(), "total_differs")
        .when(col("detected") < col("created"), "detected_before_created")
    )
    output_cols = [
        "order_id",
        "user_id",
        "total",
        "detected",
        "folder_date",
        problem.alias("problem"),
    ]
    return joined.select(*output_cols).where(col("problem").isNotNull())


def reconcile_metrics(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return corrected summary metrics alongside the raw ones.

    Corrected metrics use the latest version of each order and only alerts with a matching order.
    """
    latest = F.max(struct("stored_at", "total", "item_count")).alias("latest")
    per_order = orders.groupBy("order_id").agg(count("*").alias("rows"), latest)
    alert_flags = alerts.select("order_id").distinct().withColumn("named", lit(True))
    has_id = col("order_id").isNotNull()
    is_stored = col("rows").isNotNull()
    total, item_count = (
        when(has_id, col(f"latest.{name}")) for name in ("total", "item_count")
    )
    order_count = count_if(has_id & is_stored)
    alerted_count = count_if(is_stored & col("named"))
    return per_order.join(alert_flags, "order_id", "full").agg(
        sum_or_zero("rows").alias("order_rows"),
        order_count.alias("order_count"),
        alerted_count.alias("alerted_orders"),
        count_if(has_id & ~is_stored).alias("orphan_alert_ids"),
        percent(count("named"), F.sum("rows")).alias("raw_percentage"),
        percent(alerted_count, order_count).alias("percentage"),
        zero_if_null(try_divide(F.sum(total).cast("double"), count(total))).alias(
            "average_total"
        ),
        zero_if_null(avg(item_count)).alias("average_item_count"),
    )


def alert_order_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List alerts whose order is missing, differs in user or total, or postdates the alert."""
    return find_mismatches(*load_histories(spark, data_dir))


def corrected_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicates, malformed lines and orphan alerts distort the summary metrics."""
    return reconcile_metrics(*load_histories(spark, data_dir))

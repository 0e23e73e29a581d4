"""User profiles and weekly cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    min_by,
    struct,
)

from tillwatch.functions.amounts import AMOUNT_SUM_TYPE, zero_if_null
from tillwatch.functions.times import week_start
from tillwatch.sources.tables import load_histories


def profile_users(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Aggregate orders, spend, activity, alerts and the top alert reason per non-null user id.

    Each part is pre-aggregated by user and a second column, so a hot user is spread across tasks.
    """
    orders, alerts = (df.where(col("user_id").isNotNull()) for df in (orders, alerts))
    spend_stats = (
        orders.where(col("order_id").isNotNull())
        .groupBy("user_id", "order_id")
        .agg(F.max("total").alias("total"))
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("total").alias("spend"),
            F.max("total").alias("max_total"),
        )
    )
    activity_stats = orders.groupBy("user_id").agg(
        F.min("folder_date").alias("first_date"),
        F.max("folder_date").alias("last_date"),
        count_distinct("folder_date").alias("active_days"),
    )
    alert_stats = alerts.groupBy("user_id").agg(
        count("*").alias("alert_rows"),
        count_distinct("order_id").alias("alerted_orders"),
    )
    top_reasons = (
        alerts.select("user_id", explode("razones").alias("razon"))
        .dropna()
        .groupBy("user_id", "razon")
        .count()
        .groupBy("user_id")
        .agg(min_by("razon", struct(-col("count"), "razon")).alias("top_reason"))
    )
    # Spend implies activity and a reason implies an alert, so only one full outer join is needed.
    buyers = activity_stats.join(spend_stats, "user_id", "left")
    return buyers.join(
        alert_stats.join(top_reasons, "user_id", "left"), "user_id", "full"
    ).select(
        "user_id",
        zero_if_null("order_count").alias("order_count"),
        zero_if_null("spend").cast(AMOUNT_SUM_TYPE).alias("spend"),
        "max_total",
        "first_date",
        "last_date",
        *(
            zero_if_null(name).alias(name)
            for name in ("active_days", "alert_rows", "alerted_orders")
        ),
        "top_reason",
    )


def compute_cohort_retention(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count users who order, and those also alerted, by first-order week and weeks since then."""
    user_weeks = (
        orders.select("user_id", "folder_date", lit(True).alias("is_order"))
        .union(alerts.select("user_id", "folder_date", lit(False)))
        .where(col("user_id").isNotNull())
        .groupBy("user_id", week_start("folder_date").alias("week"))
        .agg(
            bool_or("is_order").alias("active"),
            bool_or(~col("is_order")).alias("alerted"),
        )
        .where("active")
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohort_counts = user_weeks.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_users"), count_if("alerted").alias("alerted_users")
    )
    # All members are active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_counts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        "alerted_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with orders, spend, activity, alerts and the most frequent reason."""
    return profile_users(*load_histories(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and alerted user counts for cohorts based on first-order week."""
    return compute_cohort_retention(*load_histories(spark, data_dir))

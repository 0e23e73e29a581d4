"""Approximate distinct counts of orders and users using HyperLogLog sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from tillwatch.functions.amounts import zero_if_null, percent, sum_or_zero
from tillwatch.functions.times import week_start
from tillwatch.operators.skew import sketch_merge_bucket
from tillwatch.operators.stacking import union_by_name
from tillwatch.sinks.table import VersionedTable
from tillwatch.sources.tables import load_histories, load_orders
from tillwatch.storage import scratch_path

# 2^15 registers: at most 32 KB per sketch, for a standard error of 0.6%.
SKETCH_BITS = 15
RANGE_DAYS = (1, 7, 30)


def estimate_alerted_share(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Estimate the report's share of alerted orders per week and overall (null ``week_start``)."""
    week = week_start("folder_date").alias("week_start")
    weekly_orders = orders.groupBy(week).agg(count("*").alias("order_rows"))
    # Hash first so that a null id counts as one distinct value, matching the report.
    weekly_alerts = _build_sketches(
        alerts.select(week, xxhash64("order_id").alias("ids"))
    )
    weekly = union_by_name(weekly_orders, weekly_alerts)
    aggs = [
        sum_or_zero("order_rows").alias("order_rows"),
        _estimate_union(col("ids")).alias("alerted_orders"),
    ]
    period_counts = union_by_name(
        weekly.groupBy("week_start").agg(*aggs), weekly.agg(*aggs)
    )
    return period_counts.withColumn(
        "percentage", percent(col("alerted_orders"), "order_rows")
    )


def store_day_summaries(orders: DataFrame, path: str) -> VersionedTable:
    """Upsert a row count and user sketch for each day in ``orders``; other days are unchanged."""
    table = VersionedTable(orders.sparkSession, path, key=["folder_date"])
    daily_sketches = _build_sketches(
        orders.select("folder_date", col("user_id").alias("users"))
    )
    table.update(daily_sketches.withColumnRenamed("rows", "order_rows"))
    return table


def estimate_active_users(
    summaries: DataFrame, window_days: Sequence[int] = RANGE_DAYS
) -> DataFrame:
    """Estimate distinct users in trailing windows ending on each day, from daily summaries only."""
    age = col("age")
    user_counts = [
        _estimate_union(when(age < days, col("users"))).alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        summaries.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("folder_date", age).alias("folder_date"))
        .agg(F.max(when(age == 0, col("order_rows"))).alias("order_rows"), *user_counts)
        .where(col("order_rows").isNotNull())
    )


def _build_sketches(df: DataFrame) -> DataFrame:
    """Group by the first column (the period), counting rows and sketching the second column."""
    period_col, value_col = df.columns
    return (
        df.withColumn("merger", sketch_merge_bucket())
        .groupBy(period_col, "merger")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(value_col, SKETCH_BITS).alias(value_col),
        )
        .groupBy(period_col)
        .agg(F.sum("rows").alias("rows"), hll_union_agg(value_col).alias(value_col))
    )


def _estimate_union(sketches: Column) -> Column:
    # The estimate of an unmerged sketch depends on insertion order.
    # A self-union keeps only the registers, so equal sets give equal estimates.
    union = hll_union_agg(sketches)
    return zero_if_null(hll_sketch_estimate(hll_union(union, union)))


def approx_alerted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly and overall share of alerted orders without an exact distinct count."""
    return estimate_alerted_share(*load_histories(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from one small stored summary per day."""
    table = store_day_summaries(
        load_orders(spark, data_dir), scratch_path(spark, "day-summaries")
    )
    return estimate_active_users(table.read())

"""Approximate percentiles of order totals and heavy-hitter detection for users."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    expr,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tillwatch.events import KINDS, EventKind
from tillwatch.functions.amounts import AMOUNT_TYPE
from tillwatch.functions.times import week_start
from tillwatch.operators.skew import sketch_merge_bucket
from tillwatch.plans.orders import mark_alerted
from tillwatch.sources.tables import load_histories, load_history

PERCENTILES = (50, 90, 95, 99)
# KLL sketch size. The normalized rank error is below 0.04% with 99% confidence.
SKETCH_SIZE = 8192
HEAVY_HITTER_SHARE = 0.005


def estimate_total_percentiles(
    orders: DataFrame, alerts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of totals by alert status, per week and overall (null ``week_start``).

    Each order is added to one sketch. Sketches are merged per week in two stages, then rolled up
    overall. They retain samples in integer cents, so every percentile is an actual order total.
    """
    cents = (col("total") * 100).cast("bigint")
    merged_sketch = kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    ranks = lit([percentile / 100 for percentile in percentiles])
    percentile_values = arrays_zip(
        lit(list(percentiles)), kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        mark_alerted(orders.where(col("total").isNotNull()), alerts)
        .withColumns(
            {"week_start": week_start("folder_date"), "merger": sketch_merge_bucket()}
        )
        .groupBy("week_start", "alerted", "merger")
        .agg(kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"))
        .groupBy("week_start", "alerted")
        .agg(merged_sketch)
        .withColumn("week_start", explode(array("week_start", lit(None))))
        .groupBy("week_start", "alerted")
        .agg(merged_sketch)
        .withColumn("row_count", kll_sketch_get_n_bigint("sketch"))
        .select("*", inline(percentile_values).alias("percent", "cents"))
        .withColumn("total", (col("cents") * expr("0.01")).cast(AMOUNT_TYPE))
        .select("week_start", "alerted", "percent", "row_count", "total")
    )


def estimate_heavy_users(
    events: DataFrame, kind: EventKind, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return every user with at least ``min_share`` of the rows, and none below half that share.

    Uses a single pass with a frequent-items sketch, sized to keep the error below a tenth of
    ``min_share``, so a threshold midway between the two bounds satisfies both. Per-partition
    sketches are merged in two stages so that no single task receives them all.
    """
    top_k = lit(math.ceil(2 / min_share))
    num_counters = lit(math.ceil(40 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("user_id"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_users = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        events.where(col("user_id").isNotNull())
        .withColumn("merger", sketch_merge_bucket())
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("all_rows"))
        .groupBy(lit(kind.name).alias("kind"))
        .agg(merged_sketch.alias("sketch"), F.sum("all_rows").alias("all_rows"))
        .select(
            "kind", inline(top_users).alias("user_id", "estimated_rows"), "all_rows"
        )
        .where(col("estimated_rows") >= col("all_rows") * (0.75 * min_share))
    )


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of order totals by alert status, since averages hide the long tail."""
    return estimate_total_percentiles(*load_histories(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in orders and alerts without computing a count for every user."""
    order_users, alert_users = (
        estimate_heavy_users(load_history(spark, data_dir, k), k) for k in KINDS
    )
    return order_users.unionByName(alert_users)

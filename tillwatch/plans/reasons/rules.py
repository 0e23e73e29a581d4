"""Analyze the amount and item-count rules: alert rates, backtests and threshold fitting."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.amounts import AMOUNT_TYPE, amount_sum, zero_if_null
from tillwatch.operators.ranking import top_k_per_group
from tillwatch.operators.sequences import Sequences, group_sum, running_sum
from tillwatch.operators.skew import salted_join
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.orders import (
    ORDER_KEY,
    get_alerted_order_ids,
    find_hot_orders,
    mark_alerted,
    get_order_reasons,
    get_max_order_sizes,
)
from tillwatch.sources.tables import load_histories
from tillwatch.storage import materialize

# Band labels mapped to inclusive upper bounds; the last band is unbounded.
TOTAL_BANDS = {"to_100": 100, "to_300": 300, "to_500": 500, "over_500": None}
ITEM_BANDS = {"to_3": 3, "4_to_7": 7, "from_8": None}

AMOUNT_LIMITS = (300, 500, 750, 1000)
ITEM_LIMITS = (4, 8, 12, 20)

MIN_SUPPORT_PERCENT = 5


def compute_alert_rate_by_band(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the alert rate of order rows by total and item-count band. ``all`` is a subtotal."""
    bands = {
        "total_band": _assign_band("total", TOTAL_BANDS),
        "item_band": _assign_band("item_count", ITEM_BANDS),
    }
    band_stats = (
        mark_alerted(orders, alerts)
        .withColumns(bands)
        .groupBy(*bands)
        .agg(
            count("*").alias("order_rows"),
            count_if("alerted").alias("alerted_rows"),
            F.sum(when(col("alerted"), col("total"))).alias("alerted_total"),
        )
    )
    return (
        band_stats.cube(*bands)
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("alerted_rows").alias("alerted_rows"),
            (F.sum("alerted_rows") / F.sum("order_rows")).alias("alert_share"),
            amount_sum("alerted_total").alias("alerted_total"),
        )
        .fillna("all")
    )


def backtest_limits(
    orders: DataFrame,
    alerts: DataFrame,
    amount_limits: Sequence[int] = AMOUNT_LIMITS,
    item_limits: Sequence[int] = ITEM_LIMITS,
) -> DataFrame:
    """Backtest every pair of amount and item limits against the recorded alerts in one pass."""
    alerted = col("alerted")

    def evaluate_limits(amount_limit: int, item_limit: int) -> Column:
        is_flagged = (col("total") > amount_limit) | (col("item_count") >= item_limit)
        return struct(
            lit(amount_limit).alias("amount_limit"),
            lit(item_limit).alias("item_limit"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & alerted).alias("hits"),
        )

    trials = itertools.starmap(
        evaluate_limits, itertools.product(amount_limits, item_limits)
    )
    hot = find_hot_orders(orders)
    return (
        mark_alerted(get_max_order_sizes(orders, hot), alerts, hot)
        .agg(array(*trials).alias("trials"), count_if(alerted).alias("alerted"))
        .select(inline("trials"), alerted)
        .withColumns(
            {
                "missed": alerted - col("hits"),
                "hit_share": try_divide("hits", "flagged"),
                "recall": try_divide("hits", alerted),
            }
        )
        .drop("alerted")
    )


def fit_thresholds(
    orders: DataFrame, alerts: DataFrame, min_support_percent: int = MIN_SUPPORT_PERCENT
) -> DataFrame:
    """Find the threshold with the best separation for each frequent reason and feature.

    Positives are orders with the reason; negatives are all other alerted orders. ``separation`` is
    Youden's J: the fraction of positives at or above the threshold minus that of negatives. Only
    values seen in positives are tried, since raising a threshold to the next such value excludes
    only negatives.
    """
    hot = find_hot_orders(orders)
    sizes = get_max_order_sizes(orders, hot).dropna()
    examples = materialize(
        salted_join(
            sizes, get_alerted_order_ids(alerts), ORDER_KEY, "inner", hot, hot.tasks
        )
    )
    labeled_examples = salted_join(
        get_order_reasons(alerts), examples, ["order_id"], "inner"
    )
    # Rows with a null reason hold the counts across all examples.
    cumulative_counts = materialize(
        _count_orders_at_or_above(union_by_name(labeled_examples, examples))
    )
    overall_counts = (
        cumulative_counts.where(col("razon").isNull())
        .withColumnsRenamed({"reached": "predicted", "orders": "examples"})
        .drop("razon")
    )
    true_positives = col("hits")
    positives = col("carriers")
    false_positives = col("false_hits")
    negatives = col("examples") - positives
    candidates = (
        cumulative_counts.where(col("razon").isNotNull())
        .withColumnsRenamed({"reached": "hits", "orders": "carriers"})
        .where(positives * 100 >= examples.count() * min_support_percent)
        .join(overall_counts, ["feature", "threshold"])
        .withColumn("false_hits", col("predicted") - true_positives)
    )
    decimal_type = "decimal(18,0)"
    score = (
        true_positives.cast(decimal_type) * greatest(negatives, lit(1))
        - false_positives.cast(decimal_type) * positives
    )
    best = top_k_per_group(
        candidates, ["razon", "feature"], [score.desc(), asc("threshold")], 1
    )
    separation = true_positives / positives - zero_if_null(
        try_divide(false_positives, negatives)
    )
    return best.select(
        "razon",
        "feature",
        "threshold",
        separation.alias("separation"),
        positives,
        true_positives,
        false_positives,
    )


def _count_orders_at_or_above(examples: DataFrame) -> DataFrame:
    """Count orders at or above each value (``reached``) per reason and feature.

    ``orders`` is the total count for that reason and feature.
    """
    features = [
        col(name).cast(AMOUNT_TYPE).alias(name) for name in ("total", "item_count")
    ]
    counts = (
        examples.unpivot("razon", features, "feature", "threshold")
        .groupBy("razon", "feature", "threshold")
        .count()
        .withColumn("descending", -col("threshold"))
    )
    by_threshold_desc = Sequences.of(counts, ["razon", "feature"], ["descending"])
    cumulative_counts = by_threshold_desc.measure(
        reached=running_sum("count"), orders=group_sum("count")
    )
    return cumulative_counts.rows.drop("count", "descending")


def _assign_band(col_name: str, bands: Mapping[str, int | None]) -> Column:
    value = col(col_name)
    band = when(value.isNull(), "unknown")
    for label, upper_bound in bands.items():
        band = (
            band.otherwise(label)
            if upper_bound is None
            else band.when(value <= upper_bound, label)
        )
    return band


def alert_rate_by_total_and_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert rates by order total and item count to show where alerts concentrate."""
    return compute_alert_rate_by_band(*load_histories(spark, data_dir))


def rule_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the amount and item-count rules with 16 pairs of limits against recorded alerts."""
    return backtest_limits(*load_histories(spark, data_dir))


def reason_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the active rules by fitting amount and item-count thresholds to each reason."""
    return fit_thresholds(*load_histories(spark, data_dir))

"""Unsupervised anomaly detection for orders.

Uses the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012): each factor is
binned and scored as the log ratio of the largest bin count to the count of the order's bin.

- ``amount``, ``basket``, ``hour``: the order total, item count and hour of day.
- ``pace``: the time since the user's previous order, normalized for their order frequency.
- ``habit``: the order total relative to the user's other orders.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    map_from_arrays,
    nullif,
    signum,
    size,
    try_divide,
    try_element_at,
    when,
)

from tillwatch.functions.amounts import zero_if_null
from tillwatch.functions.reasons import rule_reasons
from tillwatch.functions.times import seconds_between, utc_hour
from tillwatch.operators.sequences import Sequences, group_sum, previous_non_null
from tillwatch.plans.orders import get_latest_versions
from tillwatch.sources.tables import load_orders
from tillwatch.storage import materialize

FACTORS = ("amount", "basket", "hour", "pace", "habit")

_OUTPUT_COLUMNS = (
    "order_id",
    "user_id",
    "total",
    "item_count",
    "created",
    "seconds_since_previous",
)


def score_orders(orders: DataFrame) -> DataFrame:
    """Return each order's latest version with per-factor scores, their sum and the top factor.

    High scores where ``meets_rule`` is false are anomalies that the fixed rules miss. Nulls
    score 0 because they indicate a data quality issue rather than an anomalous order.
    """
    binned = materialize(_bin_orders(orders))
    # Safe to collect: bins are logarithmic, so there are a few hundred at most.
    bins = binned.unpivot([], list(FACTORS), "factor", "bin").dropna()
    histograms: dict[str, dict[int, int]] = defaultdict(dict)
    for factor, bin_id, count in bins.groupBy("factor", "bin").count().collect():
        histograms[factor][bin_id] = count

    score_exprs = {
        f"{name}_score": _rarity_score(col(name), histograms[name]) for name in FACTORS
    }
    scores = [col(column) for column in score_exprs]
    max_score = nullif(greatest(*scores), lit(0.0))
    main_factor = coalesce(
        *(when(s == max_score, name) for s, name in zip(scores, FACTORS))
    )
    return binned.withColumns(score_exprs).select(
        *_OUTPUT_COLUMNS,
        *scores,
        sum(scores).alias("anomaly_score"),
        main_factor.alias("main_factor"),
        (size(rule_reasons(col("total"), col("item_count"))) > 0).alias("meets_rule"),
    )


def _bin_orders(orders: DataFrame) -> DataFrame:
    amount_bin = col("amount")
    has_user = col("user_id").isNotNull()
    latest_orders = get_latest_versions(orders).drop("stored_at")
    binned = latest_orders.withColumn("amount", _log_bin(col("total"), per_doubling=2))
    sequences = Sequences.of(binned, ["user_id"], ["created", "order_id"]).measure(
        previous=previous_non_null(col("created")),
        user_orders=group_sum(lit(1)),
        user_amounts=group_sum(amount_bin.isNotNull().cast("int")),
        user_amount_sum=group_sum(amount_bin),
    )
    gap_seconds = when(has_user, seconds_between("previous", "created"))
    baseline_bin = try_divide(
        col("user_amount_sum") - amount_bin, col("user_amounts") - 1
    )
    return sequences.rows.withColumn("seconds_since_previous", gap_seconds).select(
        *_OUTPUT_COLUMNS,
        amount_bin,
        _log_bin(col("item_count"), per_doubling=1).alias("basket"),
        utc_hour("created").alias("hour"),
        _log_bin(gap_seconds * col("user_orders"), per_doubling=1).alias("pace"),
        when(has_user, floor(amount_bin - baseline_bin + 0.5))
        .cast("int")
        .alias("habit"),
    )


def _log_bin(value: Column, per_doubling: int) -> Column:
    value = value.cast("double")
    return (signum(value) * ceil(log2(F.abs(value) + 1) * per_doubling)).cast("int")


def _rarity_score(bin_id: Column, histogram: dict[int, int]) -> Column:
    max_count = max(histogram.values(), default=1)
    scores_by_bin = map_from_arrays(
        lit(list(histogram)).cast("array<int>"),
        lit([math.log(max_count / count) for count in histogram.values()]).cast(
            "array<double>"
        ),
    )
    return zero_if_null(try_element_at(scores_by_bin, bin_id))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order on all ``FACTORS`` to find anomalies that no rule covers."""
    return score_orders(load_orders(spark, data_dir))

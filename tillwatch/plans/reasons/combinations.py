"""Co-occurrence analysis of alert reasons, using exact string matching."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from tillwatch.functions.reasons import sorted_distinct_reasons
from tillwatch.operators.skew import salted_join
from tillwatch.plans.orders import get_order_reasons
from tillwatch.sources.tables import load_alerts
from tillwatch.storage import materialize

MIN_OCCURRENCES = 3
MIN_SUPPORT = Fraction(5, 1000)

_ITEMSET_SCHEMA = "items array<string>, freq bigint"


def find_reason_pairs(alerts: DataFrame, min_rows: int = MIN_OCCURRENCES) -> DataFrame:
    """Find reason pairs that co-occur in at least ``min_rows`` alert rows, with overlap and lift.

    ``overlap`` is the Jaccard similarity. Pairs are generated within an alert's reason list, once
    per distinct list. Reasons that appear in fewer than ``min_rows`` rows are pruned first, which
    excludes free-text notes.
    """
    reason_lists = materialize(
        alerts.groupBy(sorted_distinct_reasons("razones").alias("razones"))
        .agg(count("*").alias("rows"))
        .where(size("razones") > 0)
        .withColumn("list_id", monotonically_increasing_id())
    )
    exploded = reason_lists.select("list_id", "rows", explode("razones").alias("razon"))
    reason_counts = exploded.groupBy("razon").agg(F.sum("rows").alias("reason_rows"))
    pruned = (
        salted_join(
            exploded,
            reason_counts.where(col("reason_rows") >= min_rows),
            ["razon"],
            "inner",
        )
        .groupBy("list_id", "rows")
        .agg(sort_array(collect_list(struct("razon", "reason_rows"))).alias("reasons"))
    )
    later_reasons = F.slice("reasons", col("index") + 2, size("reasons"))
    pairs = (
        pruned.select("rows", "reasons", posexplode("reasons").alias("index", "a"))
        .select("rows", "a", explode(later_reasons).alias("b"))
        .select("rows", "a.*", "b.*")
        .toDF("rows", "razon_a", "rows_a", "razon_b", "rows_b")
        .groupBy("razon_a", "razon_b", "rows_a", "rows_b")
        .agg(F.sum("rows").alias("together"))
    )
    pair_count = col("together")
    count_a = col("rows_a")
    count_b = col("rows_b")
    total_count = reason_lists.agg(F.sum("rows")).scalar()
    return pairs.where(pair_count >= min_rows).select(
        "razon_a",
        "razon_b",
        pair_count,
        count_a,
        count_b,
        (pair_count / (count_a + count_b - pair_count)).alias("overlap"),
        (
            pair_count.cast("double") * total_count / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def mine_reason_sets(
    alerts: DataFrame,
    min_orders: int = MIN_OCCURRENCES,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Mine frequent itemsets of reasons across orders with FP-growth and flag the maximal ones."""
    reasons = materialize(get_order_reasons(alerts))
    order_count = reasons.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(order_count * min_support))
    # Pruning infrequent reasons first bounds basket size, however many alerts an order has.
    frequent_reasons = reasons.groupBy("razon").count().where(col("count") >= min_count)
    baskets = materialize(
        salted_join(reasons, frequent_reasons, ["razon"], "semi")
        .groupBy("order_id")
        .agg(collect_list("razon").alias("items"))
    )
    itemsets = materialize(
        _mine_frequent_itemsets(baskets, min_count).select(
            sort_array("items").alias("razones"),
            size("items").alias("set_size"),
            col("freq").alias("order_count"),
            (col("freq") / order_count).alias("support"),
        )
    )
    immediate_subsets = transform(
        "razones", lambda reason: array_remove("razones", reason)
    )
    non_maximal = itemsets.select(
        explode(immediate_subsets).alias("razones")
    ).distinct()
    non_maximal_flags = non_maximal.withColumn("is_maximal", lit(False))
    return itemsets.join(non_maximal_flags, "razones", "left").fillna(
        {"is_maximal": True}
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    basket_count = baskets.count()
    if basket_count < min_count:
        return baskets.sparkSession.createDataFrame([], _ITEMSET_SCHEMA)
    # FPGrowth rounds minSupport * basket_count up; subtract 0.5 to absorb floating-point error.
    return (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )


def reason_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurring reason pairs, which suggest overlapping rules."""
    return find_reason_pairs(load_alerts(spark, data_dir))


def frequent_reason_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent reason combinations of any size across alerted orders."""
    return mine_reason_sets(load_alerts(spark, data_dir))

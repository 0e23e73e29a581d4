"""Order lists for review by the risk team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    least,
    lit,
    posexplode_outer,
    sort_array,
)

from tillwatch.functions.draws import DEFAULT_SEED, DeterministicRandom
from tillwatch.functions.times import week_start
from tillwatch.operators.ranking import top_k_per_group
from tillwatch.operators.skew import NO_HOT_KEYS, salted_join
from tillwatch.plans.orders import (
    CURRENT_ORDER_COLUMNS,
    get_alerted_order_ids,
    get_latest_versions,
    mark_alerted,
)
from tillwatch.sources.tables import load_histories

SAMPLE_SIZE = 50


def build_cases(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the latest version of each alerted order with detection times and distinct reasons."""
    exploded_reasons = alerts.where(col("order_id").isNotNull()).select(
        "order_id", "detected", posexplode_outer("razones").alias("index", "razon")
    )
    alert_summary = exploded_reasons.groupBy("order_id").agg(
        count_if(col("index").isNull() | (col("index") == 0)).alias("alert_rows"),
        F.min("detected").alias("first_detected"),
        F.max("detected").alias("last_detected"),
        sort_array(collect_set("razon")).alias("razones"),
    )
    alerted_versions = salted_join(
        orders, get_alerted_order_ids(alerts), ["order_id"], "semi"
    )
    latest_versions = (
        get_latest_versions(alerted_versions)
        .select(*CURRENT_ORDER_COLUMNS)
        .drop("stored_at")
    )
    return latest_versions.join(alert_summary, "order_id")


def draw_weekly_sample(
    orders: DataFrame,
    alerts: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a deterministic sample stratified by week and alert status.

    Each stratum contributes up to ``sample_size`` orders. ``weight`` is the number of orders that
    each sampled order represents.
    """
    stratum_keys = ["week_start", "alerted"]
    order_weeks = (
        orders.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(week_start(F.min("folder_date")).alias("week_start"))
    )
    population = mark_alerted(order_weeks, alerts, NO_HOT_KEYS)
    random_key = DeterministicRandom(seed, "order_id").uniform("sample")
    sample = top_k_per_group(
        population, stratum_keys, [random_key, col("order_id")], sample_size
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_orders")
    )
    weight = col("stratum_orders") / least("stratum_orders", lit(sample_size))
    return sample.join(stratum_sizes, stratum_keys).select(
        "order_id", *stratum_keys, "stratum_orders", weight.alias("weight")
    )


def alerted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case list: every alerted order with its aggregated alerts and reasons."""
    return build_cases(*load_histories(spark, data_dir))


def weekly_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic weekly sample of alerted and other orders, with sampling weights."""
    return draw_weekly_sample(*load_histories(spark, data_dir))

"""Detection latency from order creation to first alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tillwatch.functions.times import MICROS_PER_SECOND, MINUTE, utc_date
from tillwatch.operators.percentiles import percentile, rank_values, count_rows_where
from tillwatch.plans.orders import get_earliest_timestamps
from tillwatch.sources.tables import load_histories

SLOW_DETECTION_SECONDS = 10 * MINUTE


def measure_detection_latency(
    orders: DataFrame,
    alerts: DataFrame,
    slow_threshold_seconds: int = SLOW_DETECTION_SECONDS,
) -> DataFrame:
    """Summarize seconds from order to first alert by creation date, with exact percentiles."""
    delays = (
        get_earliest_timestamps(orders, "created")
        .join(get_earliest_timestamps(alerts, "detected"), "order_id")
        .select(
            utc_date("created").alias("created_date"),
            (unix_micros("detected") - unix_micros("created")).alias("micros"),
        )
    )
    delay_micros = col("micros")
    metrics_micros = {
        "mean_delay": F.sum(delay_micros.cast("decimal(19,0)") * col("rows")).cast(
            "double"
        )
        / F.sum("rows"),
        "median_delay": percentile("micros", 50),
        "p95_delay": percentile("micros", 95),
        "max_delay": F.max(delay_micros),
    }
    return (
        rank_values(delays, ["created_date"], "micros")
        .groupBy("created_date")
        .agg(
            F.sum("rows").alias("order_count"),
            count_rows_where(delay_micros < 0).alias("negative_delays"),
            count_rows_where(
                delay_micros >= slow_threshold_seconds * MICROS_PER_SECOND
            ).alias("slow_orders"),
            *(
                (metric / MICROS_PER_SECOND).alias(name)
                for name, metric in metrics_micros.items()
            ),
        )
    )


def detection_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on the latency from order creation to first alert."""
    return measure_detection_latency(*load_histories(spark, data_dir))

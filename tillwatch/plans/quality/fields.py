"""Daily metrics for empty, duplicate, invalid and late-arriving events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exists, least, lit, unix_seconds

from tillwatch.events import ALERTS, ORDERS, EventKind, filter_with_event_time
from tillwatch.functions.times import MINUTE, utc_date
from tillwatch.operators.percentiles import percentile, rank_values, count_rows_where
from tillwatch.sources.tables import load_histories, load_orders

LATE_SECONDS = 5 * MINUTE


def compute_field_quality(events: DataFrame, kind: EventKind) -> DataFrame:
    """Count the rows failing each quality check per day. A row may fail several checks."""
    columns = [field.column for field in kind.fields]
    event_counts = kind.with_time(
        events.groupBy("folder_date", *columns).agg(count("*").alias("rows"))
    )
    if kind == ORDERS:
        has_detail = col("item_count") >= 1
    else:
        has_detail = exists("razones", lambda reason: reason.isNotNull())
    metrics = {
        "row_count": F.sum("rows"),
        "all_null_rows": count_rows_where(
            least(*(col(name).isNull() for name in columns))
        ),
        "surplus_copies": F.sum(col("rows") - 1),
        "null_order_id": count_rows_where(col("order_id").isNull()),
        "null_user_id": count_rows_where(col("user_id").isNull()),
        "bad_total": _count_failing_rows(col("total") > 0),
        "bad_time": count_rows_where(col(kind.time).isNull()),
        "bad_detail": _count_failing_rows(has_detail),
        "other_event_type": _count_failing_rows(col("event_type") == kind.event_type),
    }
    by_day = event_counts.groupBy(lit(kind.name).alias("kind"), "folder_date")
    return by_day.agg(*(metric.alias(name) for name, metric in metrics.items()))


def compute_ingestion_lag(
    orders: DataFrame, late_seconds: int = LATE_SECONDS
) -> DataFrame:
    """Summarize the ingestion lag of order rows, in whole seconds, by creation date."""
    with_lag = filter_with_event_time(
        orders.dropna(subset="stored_at"), "created"
    ).withColumns(
        {
            "created_date": utc_date("created"),
            "lag": unix_seconds("stored_at") - unix_seconds("created"),
        }
    )
    ranked_lags = rank_values(
        with_lag,
        ["created_date"],
        "lag",
        count_if(utc_date("stored_at") > col("created_date")).alias("after_midnight"),
        count_if(col("folder_date") != col("created_date")).alias("misfiled"),
    )
    return ranked_lags.groupBy("created_date").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(col("lag") < 0).alias("early_rows"),
        count_rows_where(col("lag") >= late_seconds).alias("late_rows"),
        F.sum("after_midnight").alias("after_midnight_rows"),
        F.sum("misfiled").alias("misfiled_rows"),
        percentile("lag", 50).alias("median_lag"),
        percentile("lag", 99).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
    )


def _count_failing_rows(check: Column) -> Column:
    """Count the rows where ``check`` is false or null."""
    return count_rows_where(~check.eqNullSafe(True))


def field_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of empty, duplicate and invalid events."""
    orders, alerts = load_histories(spark, data_dir)
    return compute_field_quality(orders, ORDERS).unionByName(
        compute_field_quality(alerts, ALERTS)
    )


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order ingestion lag, which indicates when a day's report becomes reliable."""
    return compute_ingestion_lag(load_orders(spark, data_dir))

"""Detect storage outages and clock errors in the systems that write the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, unix_seconds, when

from tillwatch.events import KINDS, EventKind, filter_with_event_time
from tillwatch.functions.times import DAY, HOUR, MINUTE, period_index, add_seconds
from tillwatch.operators.sequences import Sequences, running_sum
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.quality.fields import LATE_SECONDS
from tillwatch.sources.tables import load_history, load_orders

PERIOD_SECONDS = 10 * MINUTE
MIN_OUTAGE_ROWS = 10
# Real ingestion lag is never this long, so a larger lag means the producer's clock was reset.
CLOCK_RESET_SECONDS = 365 * DAY


def find_outages(orders: DataFrame, min_late_rows: int = MIN_OUTAGE_ROWS) -> DataFrame:
    """Find time ranges in which most of the orders placed were stored late.

    A ten-minute period is unhealthy if more than half of its order rows were late. An outage is a
    run of unhealthy periods with no healthy one in between and at least ``min_late_rows`` late
    rows in total.
    """
    lag = unix_seconds("stored_at") - unix_seconds("created")
    is_late = lag >= LATE_SECONDS
    period_stats = (
        filter_with_event_time(orders, "created")
        .where(lag.between(0, CLOCK_RESET_SECONDS))
        .groupBy(period_index("created", PERIOD_SECONDS).alias("period"))
        .agg(
            F.min(when(is_late, col("created"))).alias("first_created"),
            F.max(when(is_late, col("created"))).alias("last_created"),
            count("*").alias("order_rows"),
            count_if(is_late).alias("late_rows"),
            F.max(lag).alias("max_lag"),
        )
    )
    is_healthy = col("late_rows") * 2 <= col("order_rows")
    return (
        Sequences.of(period_stats, [], ["period"])
        .measure(sound_before=running_sum(is_healthy.cast("int")))
        .rows.where(~is_healthy)
        .groupBy("sound_before")
        .agg(
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
            F.sum("order_rows").alias("order_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.max("max_lag").alias("max_lag"),
        )
        .where(col("late_rows") >= min_late_rows)
        .drop("sound_before")
    )


def find_clock_errors(events: DataFrame, kind: EventKind) -> DataFrame:
    """Find rows whose event time is implausible given their ingestion time.

    A clock that is ``ahead`` by half an hour or more is assumed to be in another time zone, so
    ``likely_time`` shifts the event time back by whole hours. For a ``reset`` clock,
    ``likely_time`` falls back to ``stored_at``.
    """
    clock_skew = unix_seconds(kind.time) - unix_seconds("stored_at")
    hours_ahead = floor(clock_skew / HOUR + 0.5)
    corrected_time = when(clock_skew > 0, add_seconds(kind.time, -hours_ahead * HOUR))
    invalid_events = filter_with_event_time(events, kind.time).where(
        ~clock_skew.between(-CLOCK_RESET_SECONDS, HOUR // 2 - 1)
    )
    return invalid_events.select(
        lit(kind.name).alias("kind"),
        "order_id",
        "folder_date",
        "stored_at",
        col(kind.time).alias("event_time"),
        when(clock_skew > 0, "ahead").otherwise("reset").alias("fault"),
        corrected_time.otherwise(col("stored_at")).alias("likely_time"),
    )


def storage_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order store outages. Reports that run during an outage undercount orders."""
    return find_outages(load_orders(spark, data_dir))


def wrong_clock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events from clocks that ran ahead or were reset, with an estimated event time."""
    return union_by_name(
        *(
            find_clock_errors(load_history(spark, data_dir, kind), kind)
            for kind in KINDS
        )
    )

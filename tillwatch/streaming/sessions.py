"""Gap-based sessionization of the order stream."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, when

from tillwatch.functions.amounts import AMOUNT_TYPE, AMOUNT_SUM_TYPE, amount_sum
from tillwatch.functions.times import DAY, MINUTE, period_index, add_seconds
from tillwatch.operators.stacking import union_by_name
from tillwatch.sinks.table import REMOVED, VersionedTable
from tillwatch.sources.tables import load_orders
from tillwatch.storage import scratch_path
from tillwatch.streaming.job import StreamJob, write_versioned_batches
from tillwatch.streaming.replay import StreamReplayer

SESSION_GAP_SECONDS = 30 * MINUTE

# Overflow partition for the rare sessions that span more than two periods.
_LONG_SESSION_PARTITION = 2**62
_SESSION_SCHEMA = (
    "user_id bigint, session_start timestamp, session_end timestamp, "
    f"order_rows bigint, total_sum {AMOUNT_SUM_TYPE}, max_total {AMOUNT_TYPE}"
)


def track_sessions(
    orders: DataFrame,
    path: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    partition_seconds: int = DAY,
) -> StreamJob:
    """Maintain per-user sessions, which end after more than ``gap_seconds`` of inactivity.

    The table is the job's only state and is partitioned by session start period. Each batch is
    merged with the stored sessions it may affect, so a late row can extend a session or merge
    two into one.
    """
    key_columns = ["user_id", "session_start"]
    partition = _partition(partition_seconds)
    table = VersionedTable(
        orders.sparkSession, f"{path}/table", key_columns, _SESSION_SCHEMA, partition
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = table.read(
            _candidate_partitions(batch, gap_seconds, partition_seconds)
        )
        affected = _find_affected_sessions(candidates, batch, gap_seconds)
        merged = _merge_sessions(
            union_by_name(_preaggregate_orders(batch, gap_seconds), affected),
            gap_seconds,
        )
        changes = union_by_name(merged, affected.withColumn(REMOVED, lit(True))).fillna(
            {REMOVED: False}
        )
        table.update(changes, batch_id)

    valid_orders = orders.select("user_id", "created", "total").dropna(
        subset=["user_id", "created"]
    )
    return write_versioned_batches(valid_orders, "append", path, table, upsert_batch)


def _partition(partition_seconds: int) -> Column:
    first_period, last_period = (
        period_index(name, partition_seconds)
        for name in ("session_start", "session_end")
    )
    return when(last_period <= first_period + 1, first_period).otherwise(
        _LONG_SESSION_PARTITION
    )


def _candidate_partitions(
    orders: DataFrame, gap_seconds: int, partition_seconds: int
) -> set[int]:
    """Return the partitions that may contain a session within ``gap_seconds`` of any order."""
    first_period, last_period = (
        period_index(add_seconds("created", offset), partition_seconds)
        for offset in (-gap_seconds, gap_seconds)
    )
    periods = orders.select(explode(sequence(first_period - 1, last_period))).distinct()
    return {_LONG_SESSION_PARTITION, *(period for (period,) in periods.collect())}


def _find_affected_sessions(
    sessions: DataFrame, orders: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return sessions within ``gap_seconds`` of any of their user's daily order time ranges."""
    daily_ranges = orders.groupBy(
        col("user_id").alias("visitor"), period_index("created", DAY)
    ).agg(
        add_seconds(F.min("created"), -gap_seconds).alias("earliest"),
        add_seconds(F.max("created"), gap_seconds).alias("latest"),
    )
    overlaps = expr(
        "user_id = visitor AND session_end >= earliest AND session_start <= latest"
    )
    return sessions.join(daily_ranges, overlaps, "semi")


def _preaggregate_orders(orders: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each user's orders into ``gap_seconds`` buckets, which cannot span two sessions.

    Partial aggregation runs before the shuffle, and even a hot user yields only one row per bucket.
    """
    return (
        orders.groupBy("user_id", period_index("created", gap_seconds).alias("period"))
        .agg(
            F.min("created").alias("session_start"),
            F.max("created").alias("session_end"),
            count("*").alias("order_rows"),
            amount_sum("total").alias("total_sum"),
            F.max("total").alias("max_total"),
        )
        .drop("period")
    )


def _merge_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``gap_seconds`` apart."""
    start = col("session_start")
    user_window = Window.partitionBy("user_id").orderBy(start)
    max_prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_prev_end.isNull() | (
        start > add_seconds(max_prev_end, gap_seconds)
    )
    return (
        partial_sessions.withColumn("opening", when(is_new_session, start))
        .withColumn("session_start", F.max("opening").over(user_window))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("order_rows").alias("order_rows"),
            amount_sum("total_sum").alias("total_sum"),
            F.max("max_total").alias("max_total"),
        )
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and sessionize orders by user, so a burst of orders appears as a single record."""
    replayer = StreamReplayer()
    orders = replayer.stream(
        load_orders(spark, data_dir), "user_id", "created", "total"
    )
    return replayer.run(track_sessions(orders, scratch_path(spark, "sessions")))

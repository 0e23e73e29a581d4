"""Streaming jobs that maintain the latest order versions and join orders to alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit, when

from tillwatch.functions.times import MINUTE, period_index, seconds_between
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.orders import CURRENT_ORDER_COLUMNS, get_latest_versions
from tillwatch.sinks.table import REMOVED, VersionedTable, id_range_partitions
from tillwatch.sources.tables import load_alerts, load_orders
from tillwatch.storage import scratch_path
from tillwatch.streaming.job import (
    StreamJob,
    write_versioned_batches,
    upsert_aggregates,
)
from tillwatch.streaming.replay import StreamReplayer

MATCH_WINDOW_SECONDS = 10 * MINUTE

_MATCH_COLUMNS = ["order_id", "created", "detected"]
# Including the period in the join key avoids a cross product of all events for a hot order ID.
_JOIN_KEYS = ["order_id", "period"]


def track_current_orders(orders: DataFrame, path: str) -> StreamJob:
    """Upsert each order's latest version. A late-arriving older version does not overwrite it."""
    latest = get_latest_versions(orders).select(*CURRENT_ORDER_COLUMNS)
    return upsert_aggregates(
        latest, ["order_id"], path, id_range_partitions("order_id")
    )


def match_alerts(
    orders: DataFrame,
    alerts: DataFrame,
    path: str,
    within_seconds: int = MATCH_WINDOW_SECONDS,
) -> StreamJob:
    """Left join each order to its alerts detected less than ``within_seconds`` after creation.

    An unmatched order is emitted immediately with a null ``detected``. That row is retracted when
    a match arrives, however late, which a watermarked outer join cannot do. The table is the job's
    only state, so it also stores each alert with a null ``created`` to match late-arriving orders.
    """
    events = union_by_name(
        orders.select("order_id", "created").dropna(),
        alerts.select("order_id", "detected").dropna(),
    )
    spark = orders.sparkSession
    table = VersionedTable(
        spark,
        f"{path}/table",
        _MATCH_COLUMNS,
        events.schema,
        id_range_partitions("order_id"),
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        stored = table.read(table.partitions_of(batch))
        is_order = col("created").isNotNull()
        stored_orders = stored.where(is_order)
        stored_alerts = stored.where(~is_order)
        table.update(
            _compute_match_changes(batch, stored_orders, stored_alerts, within_seconds),
            batch_id,
        )

    def read_result() -> DataFrame:
        order_rows = table.read().where(col("created").isNotNull())
        return order_rows.withColumn(
            "delay_seconds", seconds_between("created", "detected")
        )

    return write_versioned_batches(
        events, "append", path, table, upsert_batch, read_result
    )


def _compute_match_changes(
    batch: DataFrame,
    stored_orders: DataFrame,
    stored_alerts: DataFrame,
    within_seconds: int,
) -> DataFrame:
    """Return a batch's upserts, plus tombstones for unmatched rows that now have a match."""
    detected = col("detected")
    delay = seconds_between("created", "detected")
    order_period = period_index("created", within_seconds).alias("period")
    alert_period = period_index(detected, within_seconds)
    candidate_periods = explode(array(alert_period, alert_period - 1)).alias("period")

    new_alerts = batch.select("order_id", detected).dropna().distinct()
    new_orders = batch.select("order_id", "created", order_period).dropna()
    affected_orders = stored_orders.select("order_id", "created", order_period).join(
        new_alerts.select("order_id", candidate_periods), _JOIN_KEYS, "semi"
    )
    orders = (
        union_by_name(new_orders, affected_orders.withColumn("stored", lit(True)))
        .groupBy(*_JOIN_KEYS, "created")
        .agg((count("stored") > 0).alias("stored"))
    )
    alerts = (
        union_by_name(new_alerts, stored_alerts)
        .select("order_id", detected, candidate_periods)
        .distinct()
    )
    key_conditions = [col(f"o.{name}") == col(f"a.{name}") for name in _JOIN_KEYS]
    # A match on a stored order also emits a tombstone to delete the order's unmatched row.
    tombstone_flags = when(col("stored"), lit([False, True])).otherwise(lit([False]))
    order_changes = (
        orders.alias("o")
        .join(
            alerts.alias("a"),
            [*key_conditions, delay >= 0, delay < within_seconds],
            "left",
        )
        .where(~col("stored") | detected.isNotNull())
        .select(
            "o.order_id", "created", detected, explode(tombstone_flags).alias(REMOVED)
        )
        .withColumn("detected", when(~col(REMOVED), detected))
    )
    return union_by_name(order_changes, new_alerts.withColumn(REMOVED, lit(False)))


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order stream and return the latest version of each order."""
    replayer = StreamReplayer()
    orders = replayer.stream(load_orders(spark, data_dir), *CURRENT_ORDER_COLUMNS)
    return replayer.run(
        track_current_orders(orders, scratch_path(spark, "current-orders"))
    )


def stream_order_alert_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams and left join orders to alerts that followed within ten minutes."""
    replayer = StreamReplayer()
    orders = replayer.stream(load_orders(spark, data_dir), "order_id", "created")
    alerts = replayer.stream(load_alerts(spark, data_dir), "order_id", "detected")
    return replayer.run(match_alerts(orders, alerts, scratch_path(spark, "matches")))

"""Backtest two policies: an order hold after each alert, and a notification cooldown."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, unix_micros, when

from tillwatch.events import filter_with_event_time
from tillwatch.functions.times import DAY, HOUR, add_seconds, seconds_between
from tillwatch.operators.graph import find_reachable_nodes
from tillwatch.operators.sequences import (
    Sequences,
    next_non_null,
    previous_non_null,
    running_sum,
)
from tillwatch.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    aggregate_by_key,
    find_hot_keys,
)
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.orders import USER_KEY
from tillwatch.sources.tables import load_alerts, load_histories
from tillwatch.storage import materialize

HOLD_SECONDS = DAY
COOLDOWN_SECONDS = HOUR


def find_held_orders(
    orders: DataFrame, alerts: DataFrame, hold_seconds: int = HOLD_SECONDS
) -> DataFrame:
    """Return orders placed within ``hold_seconds`` of the user's last prior alert, with that alert.

    This as-of join unions both histories into one timeline per user instead of pairing rows.
    """
    is_alert = col("is_alert")
    event_time = col("moment")
    order_events = orders.select(
        "user_id", "order_id", "total", col("created").alias("moment")
    )
    alert_events = alerts.select("user_id", "order_id", col("detected").alias("moment"))
    events = union_by_name(
        order_events.where(col("order_id").isNotNull()).withColumn(
            "is_alert", lit(False)
        ),
        alert_events.withColumn("is_alert", lit(True)),
    ).where(col("user_id").isNotNull())

    def with_last_alert(hot_keys: HotKeys, df: DataFrame) -> DataFrame:
        # Deduplicate each user's orders by order id and alerts by timestamp.
        dedup_id = when(is_alert, unix_micros(event_time)).otherwise(col("order_id"))
        keyed = df.withColumn("entry", dedup_id)
        key = ["user_id", "is_alert", "entry"]
        agg_funcs = {"order_id": F.max, "total": F.max, "moment": F.min}
        aggs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        # Regular users are already in partitions of bounded size.
        deduped = (
            aggregate_by_key(keyed, key, *aggs)
            if hot_keys
            else keyed.groupBy(*key).agg(*aggs)
        )
        valid_events = deduped.where(event_time.isNotNull()).drop("entry")
        timelines = Sequences.of(
            valid_events, USER_KEY, ["moment", "is_alert", "order_id"], hot_keys
        )
        last_alert = previous_non_null(when(is_alert, struct("moment", "order_id")))
        return timelines.measure(alert=last_alert).rows

    hot_keys = find_hot_keys(events, USER_KEY)
    timelines = hot_keys.route(
        events,
        USER_KEY,
        usual=partial(with_last_alert, NO_HOT_KEYS),
        hot=partial(with_last_alert, hot_keys),
    )
    seconds_after = seconds_between("alert.moment", "moment")
    return timelines.where(~is_alert & (seconds_after <= hold_seconds)).select(
        "user_id",
        "order_id",
        "total",
        col("moment").alias("created"),
        col("alert.moment").alias("alert_detected"),
        col("alert.order_id").alias("alert_order_id"),
        seconds_after.alias("seconds_after"),
    )


def replay_cooldown(
    alerts: DataFrame, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Return the notifications sent if each suppresses the user's alerts for ``cooldown_seconds``.

    Whether an alert notifies depends on all of the user's earlier alerts. To avoid a sequential
    scan in one task, each alert timestamp becomes a graph node with an edge to the first alert
    after its cooldown. Notifications are the nodes reachable from alerts that follow a quiet period.
    """
    boundaries = materialize(_build_cooldown_boundaries(alerts, cooldown_seconds))
    start_nodes = boundaries.where(col("opens") & (col("pending") == col("change")))
    candidates = boundaries.where(~col("opens"))
    # Drop edges to nodes that follow a quiet period: they are already start nodes, so paths stay short.
    edges = candidates.where(
        col("next") < add_seconds("last_detected", cooldown_seconds)
    )
    reachable_nodes = find_reachable_nodes(start_nodes, edges, by=USER_KEY)
    return candidates.join(reachable_nodes, ["user_id", "node"], "semi").select(
        "user_id",
        col("node").alias("notified_at"),
        (col("pending") - col("change")).alias("alert_rows"),
        "last_detected",
    )


def _build_cooldown_boundaries(alerts: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Build a cooldown start row (``opens``) and end row per user and alert timestamp (``node``).

    ``pending`` counts the alerts whose own cooldown would still be active just after the row.
    """
    alert_counts = (
        filter_with_event_time(alerts.dropna(subset="user_id"), "detected")
        .groupBy("user_id", col("detected").alias("node"))
        .count()
    )
    is_start, node = col("opens"), col("node")
    boundaries = alert_counts.withColumn("opens", explode(lit([True, False]))).select(
        "user_id",
        node,
        is_start,
        when(is_start, node)
        .otherwise(add_seconds(node, cooldown_seconds))
        .alias("moment"),
        when(is_start, col("count")).otherwise(-col("count")).alias("change"),
    )
    hot_keys = find_hot_keys(alerts, USER_KEY)
    timelines = Sequences.of(boundaries, USER_KEY, ["moment", "opens"], hot_keys)
    return timelines.measure(
        pending=running_sum("change"),
        last_detected=previous_non_null(when(is_start, node)),
        next=next_non_null(when(is_start, node)),
    ).rows


def orders_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that a one-day hold on the user after each alert would have blocked."""
    return find_held_orders(*load_histories(spark, data_dir))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notifications under a one-hour per-user cooldown, with the alert count each covers."""
    return replay_cooldown(load_alerts(spark, data_dir))

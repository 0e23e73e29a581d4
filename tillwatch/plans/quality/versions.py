"""Build the version history of each order (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillwatch.operators.sequences import (
    Sequences,
    next_non_null,
    row_number,
    previous_non_null,
)
from tillwatch.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys
from tillwatch.sources.tables import load_orders

TRACKED_COLUMNS = ("user_id", "total", "item_count")

_ORDER_KEY = ("order_id",)


def build_version_history(orders: DataFrame) -> DataFrame:
    """Return one row per interval in which an order's user, total and item count were unchanged.

    Consecutive duplicates are ignored, but reverting to earlier values starts a new version.
    """
    events = orders.select("order_id", "stored_at", *TRACKED_COLUMNS).where(
        col("order_id").isNotNull() & col("stored_at").isNotNull()
    )
    hot = find_hot_keys(orders, _ORDER_KEY)
    return hot.route(
        events,
        _ORDER_KEY,
        usual=lambda df: _build_versions(df, NO_HOT_KEYS),
        # Deduplicate first: a large run of identical rows cannot be split across partitions.
        hot=lambda df: _build_versions(df.distinct(), hot),
    )


def _build_versions(events: DataFrame, hot: HotKeys) -> DataFrame:
    tracked_values = struct(*TRACKED_COLUMNS)
    versions = (
        Sequences.of(
            events, _ORDER_KEY, ["stored_at", "total", "item_count", "user_id"], hot
        )
        .measure(values_before=previous_non_null(tracked_values))
        .where(~tracked_values.eqNullSafe(col("values_before")))
        .measure(version=row_number(), valid_to=next_non_null(col("stored_at")))
    )
    return versions.rows.select(
        "order_id",
        col("version").cast("int"),
        *TRACKED_COLUMNS,
        col("stored_at").alias("valid_from"),
        "valid_to",
    )


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each order's versions and their validity intervals from its stored events."""
    return build_version_history(load_orders(spark, data_dir))

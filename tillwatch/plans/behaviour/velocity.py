"""Order velocity: per-user order counts and spend over trailing time windows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from tillwatch.functions.amounts import AMOUNT_SUM_TYPE, zero_if_null
from tillwatch.functions.times import DAY, MICROS_PER_SECOND, MINUTE, seconds_between
from tillwatch.operators.sequences import Sequences, previous_non_null, running_sum
from tillwatch.operators.skew import HotKeys, find_hot_keys
from tillwatch.plans.orders import USER_KEY, get_purchases
from tillwatch.sources.tables import load_orders

_SHORT_MICROS = 10 * MINUTE * MICROS_PER_SECOND
_LONG_MICROS = DAY * MICROS_PER_SECOND


def compute_velocity(orders: DataFrame) -> DataFrame:
    """Return each order with its user's prior 10-minute and 24-hour counts and 24-hour spend.

    Orders with the same timestamp are excluded from each other's windows. The cost per order is
    constant regardless of how many orders its window contains.
    """
    hot_keys = find_hot_keys(orders, USER_KEY)
    velocity = hot_keys.route(
        orders,
        USER_KEY,
        usual=_compute_window_velocity,
        hot=lambda df: _compute_sweep_line_velocity(df, hot_keys),
    )
    return velocity.select(
        "user_id",
        "order_id",
        "created",
        "total",
        "orders_10m",
        "orders_24h",
        col("amount_24h").cast(AMOUNT_SUM_TYPE),
        seconds_between("previous", "created").alias("seconds_since_previous"),
    )


def _build_timeline(orders: DataFrame) -> DataFrame:
    return get_purchases(orders).withColumn("micros", unix_micros("created"))


def _compute_window_velocity(orders: DataFrame) -> DataFrame:
    """Compute velocity as a difference of cumulative aggregates, for users that fit in one task."""

    def cumulative_agg(offset_micros: int, agg: Column) -> Column:
        user_window = Window.partitionBy("user_id").orderBy("micros")
        return agg.over(
            user_window.rangeBetween(Window.unboundedPreceding, -offset_micros - 1)
        )

    def trailing_agg(window_micros: int, agg: Column) -> Column:
        return zero_if_null(cumulative_agg(0, agg)) - zero_if_null(
            cumulative_agg(window_micros, agg)
        )

    return _build_timeline(orders).withColumns(
        {
            "orders_10m": trailing_agg(_SHORT_MICROS, count("*")),
            "orders_24h": trailing_agg(_LONG_MICROS, count("*")),
            "amount_24h": trailing_agg(_LONG_MICROS, F.sum("total")),
            "previous": cumulative_agg(0, F.max("created")),
        }
    )


def _compute_sweep_line_velocity(orders: DataFrame, hot: HotKeys) -> DataFrame:
    """Compute velocity for hot users with running sums over window entry and exit events."""

    def make_event(offset_micros: int, short_delta: int, long_delta: int) -> Column:
        return struct(
            (col("micros") + offset_micros).alias("moment"),
            lit(offset_micros == 0).alias("is_reading"),
            lit(short_delta).alias("short"),
            lit(long_delta).alias("long"),
        )

    event_array = array(
        make_event(0, short_delta=0, long_delta=0),
        make_event(1, short_delta=1, long_delta=1),
        make_event(_SHORT_MICROS + 1, short_delta=-1, long_delta=0),
        make_event(_LONG_MICROS + 1, short_delta=0, long_delta=-1),
    )
    sort_columns = ["moment", "is_reading", "order_id"]
    events = _build_timeline(orders).select("*", inline(event_array))
    running_totals = Sequences.of(events, USER_KEY, sort_columns, hot).measure(
        orders_10m=running_sum("short"),
        orders_24h=running_sum("long"),
        amount_24h=running_sum(col("total") * col("long")),
        previous=previous_non_null(when(col("long") == 1, col("created"))),
    )
    return running_totals.rows.where("is_reading").drop(
        "moment", "is_reading", "short", "long"
    )


def order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's recent activity before each order, to detect bursts and card testing."""
    return compute_velocity(load_orders(spark, data_dir))

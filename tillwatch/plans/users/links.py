"""Link analysis for detecting coordinated accounts.

Two users are linked if they ordered the same basket, that is the same total and item count, in
the same clock minute.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct

from tillwatch.events import filter_with_event_time
from tillwatch.functions.times import MINUTE, period_index
from tillwatch.operators.graph import connected_components
from tillwatch.operators.neighbours import Neighbours
from tillwatch.operators.skew import find_hot_keys, salted_join
from tillwatch.plans.orders import count_alerted_orders_by_user
from tillwatch.sources.tables import load_histories
from tillwatch.storage import IterationState, materialize

# The prior for a user's risk is one alert in twenty orders.
PRIOR_ALERTS = 1
PRIOR_ORDERS = 20
# The fraction of a user's risk that comes from linked users.
NEIGHBOUR_WEIGHT = 0.5
RISK_TOLERANCE = 1e-9


def find_shared_baskets(orders: DataFrame) -> DataFrame:
    """Return the basket (``group``) and user (``member``) pairs for baskets with multiple users.

    ``first_member`` is the basket's lowest user id.
    """
    basket_key = ["total", "item_count", "minute"]
    valid_orders = materialize(
        filter_with_event_time(orders, "created")
        .dropna(subset=["user_id", "item_count"])
        .where(col("total") > 0)
        .select(
            "user_id",
            "total",
            "item_count",
            period_index("created", MINUTE).alias("minute"),
        )
    )
    member_bounds = {"first_member": F.min("user_id"), "last_member": F.max("user_id")}
    # Nearly all baskets have a single buyer and are filtered out here.
    is_shared = col("first_member") < col("last_member")

    def handle_regular_keys(df: DataFrame) -> DataFrame:
        basket_window = Window.partitionBy(*basket_key)
        with_bounds = df.withColumns(
            {name: agg.over(basket_window) for name, agg in member_bounds.items()}
        )
        return with_bounds.where(is_shared).distinct()

    def handle_hot_keys(df: DataFrame) -> DataFrame:
        # Safe to broadcast: there are never more hot baskets than tasks.
        baskets = df.groupBy(*basket_key).agg(
            *(agg.alias(name) for name, agg in member_bounds.items())
        )
        return df.join(broadcast(baskets.where(is_shared)), basket_key).distinct()

    return materialize(
        find_hot_keys(valid_orders, basket_key)
        .route(valid_orders, basket_key, handle_regular_keys, handle_hot_keys)
        .select(
            struct(*basket_key).alias("group"),
            col("user_id").alias("member"),
            "first_member",
        )
    )


def find_rings(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Assign each linked user to a ring, which is a connected component of the link graph."""
    baskets = find_shared_baskets(orders)
    star_edges = baskets.select("member", "first_member")
    members = connected_components(star_edges).toDF("user_id", "ring_id")
    alerted_users = alerts.select("user_id").distinct().withColumn("alerted", lit(True))
    rings = (
        members.join(alerted_users, "user_id", "left")
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_size"), count("alerted").alias("ring_alerted_users")
        )
    )
    return (
        salted_join(members, rings, ["ring_id"], "inner")
        .join(_count_links(baskets, Neighbours(baskets)), "user_id")
        .select("user_id", "ring_id", "ring_size", "linked_users", "ring_alerted_users")
    )


def propagate_risk(
    orders: DataFrame,
    alerts: DataFrame,
    neighbour_weight: float = NEIGHBOUR_WEIGHT,
    tolerance: float = RISK_TOLERANCE,
) -> DataFrame:
    """Solve ``risk = (1 - w) * own_risk + w * mean risk of the linked users`` for linked users.

    Chebyshev semi-iteration needs about half as many passes over the links as Jacobi iteration,
    and far fewer for a weight near 1.
    """
    if not 0 <= neighbour_weight < 1:
        raise ValueError("neighbour_weight must be at least 0 and less than 1")
    baskets = find_shared_baskets(orders)
    neighbours = Neighbours(baskets)
    own_risk = (col("alerted_orders") + PRIOR_ALERTS) / (
        col("order_count") + PRIOR_ORDERS
    )
    state = IterationState(orders.sparkSession)
    users = state.save(
        _count_links(baskets, neighbours)
        .join(count_alerted_orders_by_user(orders, alerts), "user_id", "left")
        .fillna(0)
        .withColumns(dict.fromkeys(["own_risk", "risk", "previous"], own_risk))
        .drop("order_count", "alerted_orders")
    )
    # The bound is on the mean squared error over all links, and one user may account for most of it.
    link_count = users.agg(F.sum("linked_users")).first()[0] or 1
    risk = col("risk")
    previous_risk = col("previous")
    neighbour_mean = (col("around") - risk) / col("linked_users")
    jacobi_step = (1 - neighbour_weight) * col(
        "own_risk"
    ) + neighbour_weight * neighbour_mean
    with neighbours.pinned():
        for factor in _chebyshev_weights(
            neighbour_weight, tolerance / math.sqrt(link_count)
        ):
            updates = {
                "risk": previous_risk + factor * (jacobi_step - previous_risk),
                "previous": risk,
            }
            risk_sums = neighbours.total(users.select("user_id", risk)).toDF(
                "user_id", "around"
            )
            users = state.save(
                users.join(risk_sums, "user_id").withColumns(updates).drop("around")
            )
    return users.select("user_id", "own_risk", "linked_users", "risk")


def _count_links(baskets: DataFrame, neighbours: Neighbours) -> DataFrame:
    neighbourhood_sizes = neighbours.total(baskets.select("member", lit(1)).distinct())
    return neighbourhood_sizes.selectExpr(
        "member AS user_id", "value - 1 AS linked_users"
    )


def _chebyshev_weights(weight: float, tolerance: float) -> Iterator[float]:
    """Yield each step's relaxation factor until an initial error of 1 is within ``tolerance``."""
    decay = weight / (1 + math.sqrt(1 - weight**2))
    factor, error = 2.0, 2 * decay
    yield 1.0
    while error > tolerance:
        factor = 1 / (1 - weight**2 * factor / 4)
        error = error * decay
        yield factor


def user_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked, directly or transitively, by identical orders in the same minute."""
    return find_rings(*load_histories(spark, data_dir))


def user_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate alert risk across linked accounts to expose accomplices that appear low-risk."""
    return propagate_risk(*load_histories(spark, data_dir))

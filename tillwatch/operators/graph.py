"""Graph algorithms that need only a logarithmic number of joins, even for long paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tillwatch.operators.skew import HotKeys, find_hot_keys, salted_join
from tillwatch.storage import IterationState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge table with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star rooted at its minimum node. The
    edge count never grows. Nodes with only self-loops are excluded.
    """
    state = IterationState(edges.sparkSession)
    ordered = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "high", "low"
    )
    stars = state.save(ordered.where(col("high") != col("low")).distinct())
    while not _is_star_forest(stars):
        hot_nodes = find_hot_keys(_explode_endpoints(stars), ["node"])
        stars = state.save(_small_star(_large_star(stars, hot_nodes), hot_nodes))
    roots = stars.select("low", "low").distinct()
    return stars.union(roots).toDF("node", "component")


def find_reachable_nodes(
    start_nodes: DataFrame, edges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``start_nodes`` and all nodes reachable from them, using pointer doubling.

    A node is identified by the ``by`` columns and ``node``. ``edges`` must be acyclic, with at most
    one ``next`` per node, and paths from different start nodes must be disjoint. Each iteration
    doubles the distance an edge spans and prunes edges that can no longer be reached.
    """
    key, next_key = [*by, "node"], [*by, "next"]
    target_cols = [*by, col("next").alias("node")]
    reached = col("reached")
    newly_reached = col("arrived")
    visited = start_nodes.select(*key)
    edges = edges.select(*key, "next").join(
        visited.withColumn("reached", lit(True)), key, "left"
    )
    edges = materialize(edges.fillna({"reached": False}))
    while not (frontier := edges.where(reached).select(*target_cols)).isEmpty():
        visited = visited.unionByName(frontier)
        targets = edges.groupBy(*target_cols).agg(bool_or(reached).alias("arrived"))
        active = edges.join(targets, key, "left").where(
            reached | newly_reached.isNotNull()
        )
        next_hops = edges.select(*key, "next").toDF(*next_key, "after_next")
        doubled = salted_join(
            active, next_hops, next_key, "inner", find_hot_keys(edges, next_key)
        )
        doubled = doubled.withColumns(
            {"next": col("after_next"), "reached": reached | newly_reached}
        )
        edges = materialize(doubled.select(*edges.columns))
    return visited


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left", hot_nodes)
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"], "inner", hot_nodes)
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(posexplode(array("low", "high")).alias("is_high", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_inner = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )

"""Sums over each member's distinct neighbours, i.e. the members that share a group with it.

A group of n members implies n * n edges, so group sums replace explicit edges wherever possible.

For small groups, a member receives the sum of each of its groups. Pairs are enumerated only once,
to correct for double counting. The smallest groups are stored as explicit edges.

Members of a large group are flagged ``crowded``, and their edges are never fully enumerated. Each
pair is counted in the largest group it shares. Within a group, members with the same larger groups
are therefore equivalent and are merged into a *membership class* (the ``circle`` column). A huge
group, or a set of members that recurs across groups, needs just one class per group.

Each class needs the sum of its group, excluding classes already counted in a larger group. By
inclusion-exclusion, this is the group's sum, minus the sum of its intersection with each larger
group, plus that of its intersection with each pair of them, and so on. Each such set of classes (a
``pool``) is summed once and reused. Expansion stops in pools where pairwise comparison is cheaper.

The cost is linear in the number of members as long as each belongs to a bounded number of popular
groups. It is at worst quadratic, when members belong to dozens in many different combinations.
"""

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillwatch.operators.skew import find_hot_keys, salted_join, partition
from tillwatch.operators.stacking import union_by_name
from tillwatch.session import map_concurrently
from tillwatch.storage import materialize

# Approximate number of rows per side that one task compares within a pool.
BLOCK_ROWS = 1000
# Group size thresholds for switching strategy. They do not affect the results.
MAX_SMALL_GROUP_SIZE = 3
SMALL_GROUP = 64


class _WeightedEdges:
    """Materialized edges that add ``weight`` times each ``source``'s value to its ``target``."""

    def __init__(self, edges: DataFrame):
        self.table = materialize(edges.toDF("source", "target", "weight"))
        hot = find_hot_keys(self.table, ["source"])
        self._tasks = hot.tasks
        self._salts = when(hot.include(["source"]), hot.spread).otherwise(1)
        self._placed = self._place(self.table, pmod(F.hash("target"), self._salts))

    def send(self, values: DataFrame) -> DataFrame:
        """Join values to the edges and return the weighted contributions to each ``target``."""
        source = col("source").cast(self.table.schema["source"].dataType)
        values = values.toDF("source", "value").withColumn("source", source)
        values = self._place(values, explode(sequence(lit(0), self._salts - 1)))
        joined = self._placed.join(values, ["source", "salt"])
        return joined.select("target", (col("weight") * col("value")).alias("value"))

    def pin(self, stack: contextlib.ExitStack) -> None:
        if self._tasks:
            stack.callback(self._placed.unpersist)
            self._placed.persist().count()

    def _place(self, df: DataFrame, salt: Column) -> DataFrame:
        df = df.withColumn("salt", salt)
        key = ["source", "salt"]
        return (
            partition(df, key, self._tasks).sortWithinPartitions(key)
            if self._tasks
            else df
        )


class Neighbours:
    """Co-membership graph defined by distinct (``group``, ``member``) rows."""

    def __init__(self, memberships: DataFrame, block_rows: int = BLOCK_ROWS):
        count = F.count("*")
        groups = memberships.groupBy("group").agg(count.alias("size"))
        groups = materialize(groups.withColumn("pool", monotonically_increasing_id()))
        enriched = materialize(
            salted_join(memberships, groups, ["group"]).select("pool", "size", "member")
        )
        # Explicit edges are cheapest for high-degree ("busy") members, whose group count exceeds
        # their average group size.
        member_flags = enriched.groupBy("member").agg(
            (count > avg("size")).alias("busy"),
            (F.max("size") > SMALL_GROUP).alias("crowded"),
        )
        enriched = materialize(salted_join(enriched, member_flags, ["member"]))

        chains = _build_small_group_chains(enriched.where(col("size") <= SMALL_GROUP))
        if not (large_group_members := enriched.where("crowded")).isEmpty():
            chains.append(
                _build_membership_class_chain(large_group_members, block_rows)
            )
        self._paths = [
            map_concurrently(memberships.sparkSession, _WeightedEdges, chain)
            for chain in chains
        ]
        self.routes = [edges for chain in self._paths for edges in chain]

    def total(self, values: DataFrame) -> DataFrame:
        """Return the sum of each ``member``'s own ``value`` and those of its neighbours."""
        terms = []
        for first_hop, *next_hops in self._paths:
            contributions = first_hop.send(values)
            for hop in next_hops:
                contributions = hop.send(contributions.groupBy("target").sum("value"))
            terms.append(contributions)
        return (
            union_by_name(*terms).groupBy("target").sum("value").toDF("member", "value")
        )

    @contextlib.contextmanager
    def pinned(self) -> Iterator[None]:
        """Persist large edge tables so that repeated ``total`` calls shuffle only the values."""
        with contextlib.ExitStack() as stack:
            for edges in self.routes:
                edges.pin(stack)
            yield


def _build_small_group_chains(memberships: DataFrame) -> list[list[DataFrame]]:
    """Build chains of edge tables that count each pair once, unless both are ``crowded``."""
    unit_weight = lit(1)
    pair_key = ["member", "other"]
    is_summed = (F.count("*") > MAX_SMALL_GROUP_SIZE) & (count_if("crowded") <= 1)
    members = collect_list(struct("member", "crowded")).alias("seats")
    groups = materialize(
        memberships.groupBy("pool").agg(members, is_summed.alias("summed"))
    )
    pairs = (
        groups.withColumn("a", explode("seats"))
        .withColumn("b", explode("seats"))
        .selectExpr(
            "a.member",
            "b.member AS other",
            "a.crowded AND b.crowded AS crowded",
            "summed",
        )
        .where("member <= other")
    )

    def compute_weights(df: DataFrame) -> DataFrame:
        times_counted = count_if("summed") + bool_or("crowded").cast("int")
        return (
            df.groupBy(*pair_key)
            .agg((1 - times_counted).alias("weight"))
            .where("weight != 0")
        )

    edges = (
        find_hot_keys(pairs, pair_key)
        .route(pairs, pair_key, usual=compute_weights, hot=compute_weights)
        .withColumn("source", explode(array_distinct(array(*pair_key))))
        .selectExpr("source", "if(source = member, other, member)", "weight")
    )
    summed = groups.where("summed").select(
        "pool", explode("seats.member").alias("member")
    )
    sum_chain = [
        summed.select("member", "pool", unit_weight),
        summed.select("pool", "member", unit_weight),
    ]
    return [[edges]] if summed.isEmpty() else [[edges], sum_chain]


def _build_membership_class_chain(
    memberships: DataFrame, block_rows: int
) -> list[DataFrame]:
    """Build the chain of edge tables that counts each pair of ``crowded`` members once."""
    unit_weight = lit(1)
    edges = materialize(_build_high_degree_terms(memberships, block_rows))
    assignments = materialize(
        _assign_membership_classes(memberships.where(~col("busy")))
    )
    classes = materialize(assignments.drop("member").dropDuplicates(["circle"]))
    terms = union_by_name(edges, *_expand_inclusion_exclusion(classes, block_rows))
    terms = terms.groupBy("circle", "pool", "is_shared").agg(
        F.sum("weight").alias("weight")
    )
    terms = materialize(terms.where(col("weight") != 0))
    assignments = union_by_name(
        assignments, edges.select("member", "circle").distinct()
    )
    singleton_pools = assignments.select(
        "circle", col("circle").alias("pool")
    ).distinct()
    return [
        assignments.select("member", "circle", unit_weight),
        union_by_name(singleton_pools, terms.where("is_shared")).select(
            "circle", "pool", unit_weight
        ),
        terms.select("pool", "circle", "weight"),
        assignments.select("circle", "member", unit_weight),
    ]


def _build_high_degree_terms(memberships: DataFrame, block_rows: int) -> DataFrame:
    """Build terms for pairs with a high-degree member, treating each member as its own class."""
    df = memberships.withColumn("circle", _hash_id("member"))
    pairs = _pair_in_blocks(df, df.where("busy"), "member", block_rows)
    both_directions = array(
        struct("member", "other"), expr("struct(other AS member, member AS other)")
    )
    return (
        pairs.select(inline(both_directions))
        .distinct()
        .select(
            "member",
            _hash_id("member").alias("circle"),
            _hash_id("other").alias("pool"),
        )
        .withColumns({"weight": lit(1), "is_shared": lit(False)})
    )


def _assign_membership_classes(memberships: DataFrame) -> DataFrame:
    """Assign each member a class (``circle``) per ``group``, defined by its ``larger`` groups."""
    largest_first = sort_array(collect_list(struct("size", "pool")), asc=False)["pool"]
    return (
        memberships.groupBy("member")
        .agg(largest_first.alias("groups"))
        .select("*", posexplode("groups").alias("place", "group"))
        .select("member", "group", F.slice("groups", 1, col("place")).alias("larger"))
        .withColumn("circle", _hash_id("group", "larger"))
    )


def _expand_inclusion_exclusion(
    classes: DataFrame, block_rows: int
) -> Iterator[DataFrame]:
    """Yield the terms of each class's sum: a ``weight`` times a shared ``pool`` or another class.

    Each iteration intersects one more group. Within a pool, only a class's first ``open`` larger
    groups remain to be processed, which ensures that each set of groups is visited only once.
    """
    count = F.count("*")
    size = col("size")
    pending_groups = F.slice("larger", 1, col("open"))
    df = classes.select(
        "circle", _hash_id("group", "group").alias("pool"), F.size("larger")
    )
    df, sign = df.toDF("circle", "pool", "open"), 1
    while True:
        pools = materialize(
            df.groupBy("pool").agg(
                count.alias("size"),
                F.sum(col("open") + 1).alias("least_terms"),
                F.sum(F.pow(2, "open")).alias("most_terms"),
            )
        )
        hot = find_hot_keys(df, ["pool"])
        # Drop single-class pools with a pending group, as that group already covers the pool.
        df = salted_join(df, pools, ["pool"], hot=hot).where(
            (size > 1) | (col("open") == 0)
        )
        df = materialize(
            df.join(classes, "circle").withColumn("larger", pending_groups)
        )
        children = df.where(_is_cheaper_than_pairwise(col("least_terms"))).select(
            "circle",
            col("pool").alias("parent"),
            posexplode("larger").alias("open", "group"),
        )
        shared_pools = materialize(_select_pools_to_expand(pools, children))

        pairwise_df = salted_join(df, shared_pools, ["pool"], "anti", hot)
        pairwise_df = pairwise_df.withColumn("self", struct("circle", "larger"))
        yield (
            _pair_in_blocks(pairwise_df, pairwise_df, "self", block_rows)
            .where(~arrays_overlap("larger", "other.larger"))
            .selectExpr(
                "circle",
                "other.circle AS pool",
                f"{sign} AS weight",
                "false AS is_shared",
            )
        )
        if shared_pools.isEmpty():
            return
        shared_df = salted_join(df, shared_pools, ["pool"], "semi", hot)
        yield shared_df.selectExpr(
            "circle", "pool", f"{sign} AS weight", "true AS is_shared"
        )
        df = salted_join(children, shared_pools.toDF("parent"), ["parent"], "semi", hot)
        intersection_id = _hash_id(F.hex("parent"), "group").alias("pool")
        df = materialize(df.select("circle", intersection_id, "open"))
        sign = -sign


def _select_pools_to_expand(pools: DataFrame, children: DataFrame) -> DataFrame:
    """Select pools where expanding, fully or by one level, is cheaper than comparing pairs now."""
    child_sizes = children.groupBy(col("parent").alias("pool"), "group").count()
    child_costs = child_sizes.groupBy("pool").agg(
        F.sum(F.pow("count", 2)).alias("later_pairs")
    )
    one_level_cost = col("size") + coalesce("later_pairs", lit(0))
    candidates = pools.where(_is_cheaper_than_pairwise(col("least_terms"))).join(
        child_costs, "pool", "left"
    )
    return candidates.where(
        _is_cheaper_than_pairwise(least("most_terms", one_level_cost))
    ).select("pool")


def _is_cheaper_than_pairwise(num_terms: Column) -> Column:
    """Return whether the terms, at one edge in and one out each, cost less than a pool's pairs."""
    return 2 * num_terms < F.pow("size", 2)


def _pair_in_blocks(
    df: DataFrame, other_df: DataFrame, column: str, block_rows: int
) -> DataFrame:
    """Cross join each pool, one square block per task, adding ``other_df[column]`` as ``other``."""
    num_blocks = ceil(col("size") / block_rows)
    block_id = pmod(xxhash64("circle"), num_blocks)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    left = df.select("*", block_id.alias("row"), all_blocks.alias("column"))
    right = other_df.select(
        "pool", column, block_id.alias("column"), all_blocks.alias("row")
    )
    return left.join(
        right.withColumnRenamed(column, "other"), ["pool", "row", "column"]
    )


def _hash_id(*parts: Column | str) -> Column:
    """Return a 128-bit id. Members, classes and pools hash differently shaped inputs."""
    return unhex(md5(struct(*parts).cast("string")))

"""Tests for the generic operators against brute-force results on skewed data."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.builders import table
from tests.comparison import assert_same_rows
from tillwatch.operators import sequences
from tillwatch.operators.chunks import gather_full_chunks
from tillwatch.operators.graph import connected_components, find_reachable_nodes
from tillwatch.operators.neighbours import Neighbours
from tillwatch.operators.skew import (
    MIN_HOT_ROWS,
    MIN_HOT_ROWS_SETTING,
    ROWS_PER_TASK_SETTING,
    find_hot_keys,
    salted_join,
)


@pytest.fixture
def cluster_like(configure):
    """Use many shuffle partitions and disable broadcast joins, which hide skew in small tables."""
    configure("spark.sql.shuffle.partitions", 24)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def make_skewed_df(spark, num_rows, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).cast("bigint")
    return spark.range(0, num_rows, 1, 16).select("id", key.alias("key"))


def max_partition_rows(df):
    return max(
        Counter(part for (part,) in df.select(spark_partition_id()).collect()).values()
    )


@pytest.mark.parametrize("hot_key", [3, None])
def test_sampling_detects_hot_key_only_above_min_row_threshold(
    spark, configure, hot_key
):
    configure(MIN_HOT_ROWS_SETTING, MIN_HOT_ROWS)
    assert not find_hot_keys(make_skewed_df(spark, 30_000, hot_key), ["key"])
    df = make_skewed_df(spark, 300_000, hot_key)
    assert df.where(find_hot_keys(df, ["key"]).include(["key"])).count() == 100_000


def test_keys_exceeding_rows_per_task_are_hot_regardless_of_share(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 100)
    # Twenty keys with 150 rows each, only 2.5% of the total per key.
    df = spark.range(6000).selectExpr("if(id < 3000, id % 20, id) AS key")
    hot_df = df.where(find_hot_keys(df, ["key"]).include(["key"]))
    assert {key for (key,) in hot_df.collect()} == set(range(20))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark, 600, 3)
    lookup_df = spark.range(0, 600, 3).select(
        col("id").cast("int").alias("key"), lit("name")
    )
    expected_df = df.join(lookup_df, "key", how)
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how).collect(), expected_df.collect()
    )


def test_salted_join_and_sequences_spread_hot_key_across_partitions(
    spark, cluster_like
):
    df = make_skewed_df(spark, 6000, 3)
    assert (
        max_partition_rows(
            salted_join(df, spark.range(6000).toDF("key"), ["key"], "inner")
        )
        < 1200
    )
    numbered = sequences.Sequences.of(df, ["key"], ["id"]).measure(
        place=sequences.row_number()
    )
    assert max_partition_rows(numbered.rows.where("place > 0")) < 1200


@pytest.mark.parametrize("groups", [1, 1000])
def test_sequences_scale_partition_count_with_row_count(spark, configure, groups):
    configure(ROWS_PER_TASK_SETTING, 200)
    df = spark.range(3000).withColumn("key", col("id") % groups)
    numbered = sequences.Sequences.of(df, ["key"], ["id"]).measure(
        place=sequences.row_number()
    )
    assert max_partition_rows(numbered.rows.where("place > 0")) < 400
    expected = [(n, n % groups, n // groups + 1) for n in range(3000)]
    assert_same_rows(numbered.rows.collect(), expected)


@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_window_functions_match_brute_force(spark, configure, by):
    configure("spark.sql.shuffle.partitions", 7)
    rng = random.Random(1)
    # Values are sparse enough that some slices contain only nulls.
    keys = ["hot"] * 30 + [None] * 20 + list("abcdefghij")
    values = [None] * 60 + [-2, 1, 5]
    rows = [(rng.choice(keys), step, rng.choice(values)) for step in range(400)]
    expected = []
    for key, step, value in rows:
        group = [row for row in rows if not by or row[0] == key]
        non_null = [row for row in group if row[2] is not None]
        preceding = [v for _, s, v in non_null if s < step]
        following = [v for _, s, v in non_null if s > step]
        row_number = sum(s <= step for _, s, _ in group)
        running_sum = sum(preceding) + (value or 0)
        group_sum = sum(v for _, _, v in non_null)
        nearest = (preceding or [None])[-1], (following or [None])[0]
        expected.append(
            (key, step, value, row_number, running_sum, group_sum, *nearest)
        )
    result = sequences.Sequences.of(
        table(spark, "key step value", rows), by, ["step"]
    ).measure(
        place=sequences.row_number(),
        running=sequences.running_sum("value"),
        whole=sequences.group_sum("value"),
        before=sequences.previous_non_null(col("value")),
        after=sequences.next_non_null(col("value")),
    )
    assert_same_rows(result.rows.collect(), expected)


def test_only_one_partition_per_group_has_an_incomplete_chunk(spark, cluster_like):
    df = spark.range(3001).select(
        (col("id") > 4).alias("key"), F.hash("id").alias("lot")
    )
    chunked_df = gather_full_chunks(df, ["key"], 10, "lot", fan_in=4)
    row_counts = Counter(chunked_df.select("key", spark_partition_id()).collect())
    assert sum(row_counts.values()) == 3001
    assert sorted(key for (key, _), count in row_counts.items() if count % 10) == [
        False,
        True,
    ]
    assert max(row_counts.values()) < 1000


def test_connected_components_match_brute_force(spark):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(rng.sample(range(100), 100)),
        *((300, leaf) for leaf in range(200, 400)),
        *((rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(50)),
        (700, 700),
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if len(nodes) > 1
    ]
    assert_same_rows(
        connected_components(table(spark, "a b", edges)).collect(), expected
    )


def test_pointer_doubling_matches_sequential_traversal(spark):
    rng = random.Random(3)
    edges = {
        (key, node): node + rng.randint(1, 5) for key in "ab" for node in range(60)
    }
    start_nodes = [("a", 0), ("b", 7), ("c", 1)]
    expected = list(start_nodes)
    for key, node in expected:
        if (key, node) in edges:
            expected.append((key, edges[key, node]))
    edges_df = table(
        spark, "key node next", [(*src, dst) for src, dst in edges.items()]
    )
    reachable_df = find_reachable_nodes(
        table(spark, "key node", start_nodes), edges_df, ["key"]
    )
    assert_same_rows(reachable_df.collect(), expected)


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_neighbour_sums_count_each_neighbour_once(spark, block_rows):
    rng = random.Random(4)
    groups = [
        *(rng.sample(range(90), size) for size in (70, 50, 40, 20, 9, 5, 3, 2)),
        # Large groups with randomly overlapping members.
        *(rng.sample(range(200, 300), 30) for _ in range(8)),
        # Three identical large groups, and a few members that co-occur in many small groups.
        *[list(range(85, 130))] * 3,
        *([*rng.sample(range(3), 2), rng.randrange(3, 12)] for _ in range(40)),
    ]
    adjacency = defaultdict(set)
    for members in groups:
        for member in members:
            adjacency[member] |= set(members)
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    neighbours = Neighbours(table(spark, "group member", memberships), block_rows)
    totals_df = neighbours.total(
        table(spark, "member value", [(n, n**3) for n in adjacency])
    )
    expected = [
        (member, sum(peer**3 for peer in peers)) for member, peers in adjacency.items()
    ]
    assert_same_rows(totals_df.collect(), expected)


def test_stored_rows_for_large_groups_scale_linearly_with_member_count(spark):
    def count_stored_rows(num_members):
        rng = random.Random(5)
        memberships = [
            (group, n) for n in range(num_members) for group in rng.sample(range(20), 5)
        ]
        routes = Neighbours(table(spark, "group member", memberships)).routes
        return sum(route.table.count() for route in routes)

    assert count_stored_rows(4000) < 4 * count_stored_rows(1000) < 300_000

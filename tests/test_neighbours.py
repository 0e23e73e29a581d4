"""Tests for each neighbour sum strategy and for the shuffle volume of repeated sums."""

import random

import pytest

from tests.builders import table
from tests.comparison import assert_same_rows
from tillwatch.operators import neighbours
from tillwatch.operators.neighbours import Neighbours
from tillwatch.operators.skew import ROWS_PER_TASK_SETTING


def test_sum_over_small_groups_scales_with_members_not_pairs(spark):
    lines = [(slope, intercept) for slope in range(13) for intercept in range(13)]
    rows = [
        (n, 13 * x + (a * x + b) % 13)
        for n, (a, b) in enumerate(lines)
        for x in range(10)
    ]
    routes = Neighbours(table(spark, "group member", rows)).routes
    assert sum(route.table.count() for route in routes) < 3 * len(rows)


@pytest.mark.parametrize("small_group, block_rows", [(0, 2), (35, 1000), (100, 1000)])
def test_pinned_sums_are_exact_across_strategy_thresholds(
    spark, configure, monkeypatch, small_group, block_rows
):
    configure(ROWS_PER_TASK_SETTING, 500)
    monkeypatch.setattr(neighbours, "SMALL_GROUP", small_group)
    rng = random.Random(6)
    groups = [
        *(rng.sample(range(90), size) for size in (50, 40, 20, 9, 5, 4, 3, 2, 1)),
        *(rng.sample(range(200, 300), 30) for _ in range(8)),
        *[list(range(85, 110))] * 3,
        *([0, *rng.sample(range(1, 300), 1 + n % 4)] for n in range(100)),
    ]
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    adjacency = {m: set().union(*(g for g in groups if m in g)) for _, m in memberships}
    sums = Neighbours(table(spark, "group member", memberships), block_rows)
    with sums.pinned():
        totals = sums.total(
            table(spark, "member value", [(n, n**3) for n in adjacency])
        ).collect()
    assert_same_rows(
        totals, [(m, sum(n**3 for n in peers)) for m, peers in adjacency.items()]
    )

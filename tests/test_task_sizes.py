"""Tests that large aggregations scale shuffle partitions with row count and stay correct."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import alert, time_at, order, write_tables
from tests.comparison import assert_same_rows, plan_of, run_sql
from tillwatch.catalog import QUERIES
from tillwatch.operators.skew import ROWS_PER_TASK_SETTING
from tillwatch.statements import load_statement

ORDER_COUNT = 1200
ROWS_PER_TASK = 100
NEEDED_TASKS = ORDER_COUNT // ROWS_PER_TASK
HOT_USER_TASKS = NEEDED_TASKS // 4


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write skewed tables with sparse user IDs, a hot user, a hot order and null IDs."""
    user_ids = [7 if n % 4 == 0 else n % 50 * 1000 for n in range(ORDER_COUNT)]
    orders = [
        order(
            n,
            user_id,
            900 if n % 37 == 0 else 10 + n % 7,
            n % 13,
            time_at(minutes=20 * n),
        )
        for n, user_id in enumerate(user_ids)
    ]
    orders += [orders[5]] * 300 + [order(None), order(3, None)]
    alerts = [
        alert(n, user_ids[n], time=time_at(minutes=20 * n + 1))
        for n in range(0, ORDER_COUNT, 5)
    ]
    alerts += [alerts[1], alert(None), alert(-1, None)]
    tables_dir = tmp_path_factory.mktemp("sized")
    return write_tables(tables_dir, order_history=orders, alert_history=alerts)


@pytest.fixture
def fixed_tasks(spark, data_dir, configure, monkeypatch):
    """Check a query against its SQL and return its largest explicit partition count for a key."""
    configure(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    configure("spark.sql.adaptive.coalescePartitions.enabled", True)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(plan_of(df))
        original_init(writer, df)

    def run_and_count_partitions(name, key):
        df = QUERIES[name](spark, data_dir)
        assert_same_rows(df.collect(), run_sql(load_statement(name), data_dir)[1])
        shuffle_regex = rf"hashpartitioning\(.*\b{key}#.*, (\d+)\), REPARTITION_BY_NUM"
        return max(
            map(int, re.findall(shuffle_regex, "\n".join([*plans, plan_of(df)]))),
            default=0,
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return run_and_count_partitions


@pytest.mark.parametrize("name", ["rolling_week_metrics", "calendar_rollup"])
def test_partitions_scale_with_rows_for_distinct_counts_per_period(fixed_tasks, name):
    assert fixed_tasks(name, "word") >= NEEDED_TASKS


def test_partitions_scale_with_rows_for_distinct_orders_per_user(fixed_tasks):
    assert fixed_tasks("smoothed_user_alert_rate", "order_id") >= NEEDED_TASKS


def test_partitions_scale_with_rows_for_user_medians(fixed_tasks):
    assert fixed_tasks("user_spend_outliers", "user_id") >= NEEDED_TASKS


@pytest.mark.parametrize("key", [r"user_id#\w+, order_id", "total", "distance"])
def test_partitions_scale_with_rows_for_hot_user_medians(fixed_tasks, key):
    assert fixed_tasks("user_spend_outliers", key) >= HOT_USER_TASKS


def test_partitions_scale_with_rows_for_user_timelines(fixed_tasks):
    assert fixed_tasks("orders_after_alert", "user_id") >= NEEDED_TASKS


def test_partitions_scale_with_rows_for_hot_user_timelines(fixed_tasks):
    assert fixed_tasks("orders_after_alert", "entry") >= HOT_USER_TASKS


def test_partitions_scale_with_rows_for_order_segments(fixed_tasks):
    assert fixed_tasks("alert_share_change_causes", "order_id") >= NEEDED_TASKS


@pytest.mark.parametrize("name", ["rule_threshold_backtest", "reason_threshold_fit"])
def test_partitions_scale_with_rows_for_max_values_per_order(fixed_tasks, name):
    assert fixed_tasks(name, "order_id") >= NEEDED_TASKS

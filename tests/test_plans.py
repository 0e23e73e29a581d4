"""Tests for physical plan properties that matter only at scale and do not affect query results."""

import re

import pytest

from tests.builders import write_files
from tests.comparison import plan_of
from tillwatch.catalog import QUERIES
from tillwatch.events import KINDS, ORDERS
from tillwatch.operators.skew import MIN_HOT_ROWS, MIN_HOT_ROWS_SETTING
from tillwatch.sinks.table import VersionedTable, id_range_partitions
from tillwatch.sources.folders import read_events


@pytest.fixture
def plan(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: plan_of(QUERIES[name](spark, small_dir))


@pytest.fixture
def scans(spark, configure, monkeypatch):
    """Record scans from writes and collects; return a function counting them by path substring."""
    configure("spark.sql.maxMetadataStringLength", 1000)
    df_class, locations = type(spark.range(0)), []

    def record_scans(action):
        def wrapper(df):
            locations.extend(re.findall(r"Location: [^\[]*\[(.*?)\]", plan_of(df)))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "collect", record_scans(df_class.collect))
    monkeypatch.setattr(df_class, "write", property(record_scans(df_class.write.fget)))
    return lambda substring: sum(substring in location for location in locations)


def get_read_schemas(plan_text):
    return sorted(re.findall(r"ReadSchema: struct<(.*)>", plan_text))


def test_summary_scans_only_three_columns_once(plan):
    expected = ["order_id:bigint", "total:decimal(18,2),item_count:int"]
    assert get_read_schemas(plan("history_summary")) == expected


def test_calendar_rollup_scans_each_history_once(plan):
    assert len(get_read_schemas(plan("calendar_rollup"))) == len(KINDS)


def test_upsert_scans_input_once_and_rescans_keys_only_when_replacing(
    spark, tmp_path, scans
):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], partition=id_range_partitions("id", 128)
    )
    table.update(spark.range(100))
    table.update(spark.range(200, 300))
    assert scans("/loop-") == 2
    table.update(spark.range(250, 400))
    assert scans("/loop-") == 4


def test_erasure_scans_each_history_only_to_search_copy_and_count(
    spark, small_dir, scans
):
    QUERIES["erase_user_events"](spark, small_dir)
    assert [scans(f"{small_dir}/{kind.name}_history") for kind in KINDS] == [3, 3]


@pytest.mark.parametrize("name", ["top_users_by_alerts", "highest_order_totals"])
def test_top_n_queries_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize("name", ["daily_highest_order_totals", "weekly_review_sample"])
def test_top_n_per_group_applies_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit.*Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["decode_local_datetime", "encode_order_events", "tag_order_reasons"]
)
def test_row_level_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name) and "order_history.parquet" in plan(name)


def test_folders_are_read_without_shuffle_or_materialization(spark, tmp_path):
    write_files(tmp_path, {"a.json": "{}"})
    events = read_events(spark, ORDERS, str(tmp_path))
    assert "Exchange" not in plan_of(events)
    assert events.inputFiles() == [(tmp_path / "a.json").as_uri()]


@pytest.mark.parametrize(
    "name, costly",
    # columnNameOfCorruptRecord identifies the single JSON parse applied to every line.
    [
        ("live_bulk_overlap", "columnNameOfCorruptRecord"),
        ("wrong_clock_events", "make_timestamp"),
    ],
)
def test_filters_do_not_duplicate_expensive_expressions(plan, name, costly):
    assert plan(name).count(costly) == len(KINDS)


@pytest.mark.parametrize(
    "name",
    [
        "order_velocity",
        "double_submitted_orders",
        "orders_after_alert",
        "order_versions",
    ],
)
def test_timelines_without_hot_keys_need_one_shuffle(plan, configure, name):
    configure(MIN_HOT_ROWS_SETTING, MIN_HOT_ROWS)
    assert plan(name).count("Exchange") == 1


def test_filters_are_pushed_down_to_scan(plan):
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(order_id)]" in plan(
        "order_velocity"
    )

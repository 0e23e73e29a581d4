"""Tests for jobs that write histories: synthetic data generation, export and compaction."""

import datetime
import json
import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    START,
    alert,
    make_alerts_df,
    time_at,
    list_data_files,
    day_path,
    make_files_df,
    read_file_lines,
    order,
    order_rows,
)
from tests.comparison import assert_same_rows
from tillwatch.events import ALERTS, ORDERS
from tillwatch.functions.reasons import HIGH_AMOUNT, MANY_ITEMS, SUSPICIOUS_PATTERN
from tillwatch.jobs import compact, synthesize
from tillwatch.jobs.export import export_history
from tillwatch.jobs.synthesize import HistoryShape
from tillwatch.sinks.folders import write_events
from tillwatch.sources.files import read_history_files
from tillwatch.sources.folders import read_events
from tillwatch.sources.tables import load_history, load_orders

BASE_DATE = datetime.date(2026, 4, 24)


def assert_proportion(outcomes, probability):
    """Assert that the success count is within five standard deviations of the binomial mean."""
    outcomes = list(outcomes)
    stddev = math.sqrt(len(outcomes) * probability * (1 - probability))
    assert abs(sum(outcomes) - len(outcomes) * probability) <= 5 * stddev + 1


def assert_follows_tagging_rules(cases):
    """Assert that each (total, item count, reasons) tuple follows the tagging rules."""
    has_optional_reason = []
    for total, item_count, reasons in cases:
        triggered = [HIGH_AMOUNT] * ((total or 0) > 500) + [MANY_ITEMS] * (
            (item_count or 0) >= 8
        )
        assert reasons in ([*triggered, SUSPICIOUS_PATTERN], triggered) and reasons
        has_optional_reason += [reasons != triggered] if triggered else []
    assert_proportion(has_optional_reason, 0.35)


def test_synthetic_orders_match_expected_distributions(spark, medium_dir):
    rows = synthesize.synthesize_bulk_history(spark, medium_dir).collect()
    count = load_orders(spark, medium_dir).count()
    assert sorted(row.orderId for row in rows) == list(range(1, count + 1))
    ages = [(BASE_DATE - row.createdAt.date()).days for row in rows]
    lags = [
        (row.storedAt - row.createdAt.replace(microsecond=0)).total_seconds()
        for row in rows
    ]
    assert {row.eventType for row in rows} == {"CREATED"}
    assert {row.userId for row in rows} == set(range(1, 101))
    assert {row.itemCount for row in rows} == set(range(1, 21))
    assert (set(ages), set(lags)) == (set(range(30)), set(range(300)))
    assert all(15 <= row.total <= 1300 for row in rows)
    assert_proportion((age == 29 for age in ages), 1 / 30)
    assert_proportion((row.userId == 100 for row in rows), 1 / 100)
    assert_proportion((row.itemCount <= 3 for row in rows), 0.70)
    assert_proportion((row.itemCount >= 9 for row in rows), 0.05)
    assert_proportion((row.total > 300 for row in rows), 0.20 * (1 - 142.5 / 1000))
    assert_proportion((row.alerted for row in rows), 0.05)


def test_synthetic_history_is_deterministic_chunked_and_overwritten(
    spark, tmp_path, capsys
):
    shape = HistoryShape(
        60, alert_rate=0.5, base_date=BASE_DATE, days_span=2, chunk_size=7
    )
    runs = []
    for _ in range(2):
        result = synthesize.synthesize_history(spark, str(tmp_path), shape)
        files = list_data_files(result.orders_path) + list_data_files(
            result.alerts_path
        )
        assert max(len(read_file_lines(file)) for file in files) == 7
        runs.append(
            sorted(
                (file.parent, line) for file in files for line in read_file_lines(file)
            )
        )
    assert runs[0] == runs[1]
    assert len(runs[1]) == 60 + result.alert_count
    assert f"Wrote {result.alert_count} alerts" in capsys.readouterr().out
    assert (
        len(
            {
                (json.loads(line)["orderId"], directory.name)
                for directory, line in runs[1]
            }
        )
        == 60
    )


def test_unparseable_numbers_use_defaults_but_unparseable_date_raises():
    shape = HistoryShape.from_settings(
        "0", "many", "1.5", "-7", "2026-04-24", "-3", "1e3"
    )
    assert shape == HistoryShape(1, 100, 1.0, -7, BASE_DATE, 1, 5000)
    with pytest.raises(ValueError):
        HistoryShape.from_settings(base_date="24.04.2026")


def test_history_shape_constructor_clamps_out_of_range_values():
    shape = HistoryShape(user_count=0, alert_rate=5, chunk_size=0)
    assert (shape.user_count, shape.alert_rate, shape.chunk_size) == (1, 1.0, 1)


def test_tagging_follows_rules_and_is_consistent_across_duplicates(spark, medium_dir):
    rows = synthesize.tag_order_reasons(spark, medium_dir).collect()
    assert len(rows) == load_orders(spark, medium_dir).count()
    tags = {row[:3]: row.razones for row in rows}
    assert all(tags[row[:3]] == row.razones for row in rows)
    assert_follows_tagging_rules(
        (total, item_count, reasons) for (_, total, item_count), reasons in tags.items()
    )


def test_sampled_alerts_match_orders_regardless_of_partitioning(spark, medium_dir):
    orders_df = load_orders(spark, medium_dir)
    rows = synthesize.sample_alerts(orders_df).collect()
    assert_same_rows(
        synthesize.sample_alerts(orders_df.union(orders_df).repartition(5)).collect(),
        rows,
    )
    candidates_df = orders_df.select(*synthesize.CANDIDATE_COLUMNS).dropna(
        subset=["order_id", "created"]
    )
    sampled = {row[:5] for row in rows}
    assert len(sampled) == len(rows)
    assert_proportion(
        (candidate in sampled for candidate in set(candidates_df.collect())), 0.05
    )
    assert_follows_tagging_rules(
        (row.total, row.itemCount, row.razones) for row in rows
    )
    for row in rows:
        assert (row.detectedAt - row.createdAt).total_seconds() in range(600)
        assert (
            row.storedAt - row.detectedAt.replace(microsecond=0)
        ).total_seconds() in range(60)
        assert (row.eventType, row.folder_date) == ("ALERT", row.createdAt.date())


def test_sampling_allows_nulls_except_in_order_id_and_timestamp(spark):
    orders = [order(1, None, None, None), order(None), order(3, created_at=None)]
    rows = synthesize.sample_alerts(order_rows(spark, orders), alert_rate=1.0).collect()
    assert [(row.orderId, row.razones) for row in rows] == [(1, [SUSPICIOUS_PATTERN])]


def test_export_partitions_alerts_by_order_date(spark, tmp_path):
    later_date = time_at(days=5).date()
    orders = [order(1, folder_date=later_date)] * 3 + [
        order(2, created_at=None, folder_date=later_date)
    ]
    alerts = [
        alert(1, time=time_at(days=1)),
        alert(None, time=time_at(days=2)),
        alert(9, time=time_at(days=2)),
    ]
    stale_df = order_rows(spark, [order(time=time_at(days=9))])
    export_history(stale_df, make_alerts_df(spark, []), str(tmp_path))
    summary_df = export_history(
        order_rows(spark, orders), make_alerts_df(spark, alerts), str(tmp_path), 2
    )
    assert_same_rows(
        summary_df.collect(),
        [
            ("orders-bulk", "year=2026/month=03/day=02", 3, 2, 2),
            ("orders-bulk", "year=2026/month=03/day=07", 1, 1, 1),
            ("alerts-bulk", "year=2026/month=03/day=02", 1, 1, 1),
            ("alerts-bulk", "year=2026/month=03/day=04", 2, 1, 2),
        ],
    )
    assert list_data_files(tmp_path / "orders-bulk")[-1].read_text() == (
        '{"eventType":"CREATED","storedAt":"2026-03-02 12:00:00","orderId":2,"userId":1,'
        '"total":10.00,"itemCount":1,"createdAt":null}\n'
    )


@pytest.mark.parametrize("kind", [ORDERS, ALERTS], ids=lambda kind: kind.name)
def test_history_write_read_round_trip(spark, awkward_dir, tmp_path, kind):
    events_df = load_history(spark, awkward_dir, kind)
    write_events(events_df, kind, f"{tmp_path}/history")
    actual_df = read_events(spark, kind, f"{tmp_path}/history").select(
        *events_df.columns
    )
    expected = [row.asDict() for row in events_df.collect()]
    for row in expected:
        row["stored_at"] = row["stored_at"] and row["stored_at"].replace(microsecond=0)
    assert_same_rows(actual_df.collect(), (row.values() for row in expected))


def test_output_file_count_is_independent_of_input_partitioning(spark, tmp_path):
    orders_df = order_rows(
        spark, [order(n, time=time_at(days=n % 3)) for n in range(120)]
    )
    # The join inflates Spark's size estimate, so it treats this small input as a large table.
    orders_df = orders_df.join(spark.range(10**6).toDF("order_id"), "order_id")
    for num_partitions in (1, 12):
        write_events(
            orders_df.repartition(num_partitions),
            ORDERS,
            f"{tmp_path}/{num_partitions}",
        )
        assert len(list_data_files(tmp_path / str(num_partitions))) == 3


def test_compaction_preserves_non_utf8_bytes(spark, tmp_path):
    # Synthetic lines that mix Latin-1 and UTF-8 in one file.
    lines = ["Patrón".encode("latin-1"), "Patrón".encode(), b"\xff\x85\xc3"]
    (tmp_path / "alerts").mkdir()
    (tmp_path / "alerts/a.json").write_bytes(b"\r\n".join(lines))
    root, _ = compact.compact_files(
        read_history_files(spark, str(tmp_path)), f"{tmp_path}/out"
    )
    (output_file,) = list_data_files(root)
    assert sorted(output_file.read_bytes().splitlines()) == sorted(lines)


def test_compaction_preserves_lines_and_minimizes_file_count(spark, tmp_path):
    # The lines need not be JSON, since compaction never parses them.
    contents = {
        day_path("orders", START, f"{n}.json"): f" {n % 9} ñ \r\n\n" for n in range(60)
    }
    contents[day_path("orders", START, "large.json")] = "same\n" * 43
    contents[day_path("orders", START, "_hidden.json")] = "hidden"
    contents[day_path("orders-bulk", START, "empty.json")] = ""
    files_df = make_files_df(spark, ORDERS, contents)
    compact.compact_files(files_df, str(tmp_path), chunk_size=4)
    root, summary_df = compact.compact_files(files_df, str(tmp_path), chunk_size=4)

    chunks = [
        read_file_lines(file)
        for file in list_data_files(day_path(f"{root}/orders", START, ""))
    ]
    assert sorted(map(len, chunks)) == [3] + [4] * 25
    expected = [f" {n % 9} ñ " for n in range(60)] + ["same"] * 43
    assert Counter(line for lines in chunks for line in lines) == Counter(expected)
    assert_same_rows(
        summary_df.collect(),
        [
            ("order", "orders", START.date(), 61, 103, 60 * 6 + 43 * 4, 26),
            ("order", "orders-bulk", START.date(), 1, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    "spoil",
    [lambda df: df.limit(1), lambda df: df.withColumn("line", lit("longer"))],
    ids=["lines", "bytes"],
)
def test_compaction_that_fails_reconciliation_is_not_published(
    spark, tmp_path, monkeypatch, spoil
):
    monkeypatch.setattr(compact, "gather_full_chunks", lambda df, *_, **__: spoil(df))
    with pytest.raises(RuntimeError, match="do not add up"):
        compact.compact_files(
            make_files_df(spark, ORDERS, {"orders/a": "1\n2"}), str(tmp_path)
        )
    assert not (tmp_path / compact.HISTORY_DIR).exists()


def test_compaction_keeps_unusual_prefixes_inside_output_root(spark, tmp_path):
    order_files_df = make_files_df(
        spark, ORDERS, {"../a": "1", "/a": "2", "007/a": "3", "both/a": "4"}
    )
    files_df = order_files_df.union(make_files_df(spark, ALERTS, {"both/a": "5"}))
    root, summary_df = compact.compact_files(files_df, str(tmp_path))
    assert sorted(
        line for file in list_data_files(root) for line in read_file_lines(file)
    ) == list("12345")
    assert sorted(row.prefix for row in summary_df.collect()) == [
        "",
        "..",
        "007",
        "both",
        "both",
    ]

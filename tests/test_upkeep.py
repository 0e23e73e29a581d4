"""Hand-computed test cases for user erasure, retention, the star schema and run comparison."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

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
    write_files,
)
from tests.comparison import assert_same_rows
from tillwatch.events import ALERTS, KINDS, ORDERS
from tillwatch.jobs import erase, expire
from tillwatch.jobs.compare import compare_runs
from tillwatch.jobs.warehouse import Warehouse
from tillwatch.plans.report.headline import compute_headline_metrics
from tillwatch.sources.files import read_history_files
from tillwatch.sources.tables import load_history


def make_histories(spark, orders, alerts):
    return {ORDERS: order_rows(spark, orders), ALERTS: make_alerts_df(spark, alerts)}


def test_erasure_rewrites_only_lines_containing_erased_events(spark, tmp_path):
    # Synthetic lines, some deliberately malformed. User 9 has requested erasure.
    other_user_line = '{ "userId": 1, "total": 1234567890123456.78, "note": "},\\"]" }'
    review_lines = ['{"orderId":3}', '{"userId":1}{"userId":9}', '{"userId":9']
    visible_lines = [
        f" {other_user_line} ",
        "[]",
        *review_lines,
        '{"orderId":5}',
        f'[{{"userId":9}}, {other_user_line}]',
    ]
    hidden_lines = ['{"orderId":5,"userId":9}', '[{"userId":9}]', '{"userId":2}']
    contents = {
        "a.json": "\r\n".join(visible_lines),
        ".upload": "\n".join(hidden_lines),
    }
    files_df = make_files_df(
        spark,
        ORDERS,
        {day_path("orders", START, name): text for name, text in contents.items()},
    )
    histories = make_histories(
        spark, [order(1, 9), order(1, 2), order(5, None)], [alert(1, None)] * 2
    )

    audit_df = erase.erase_users(histories, files_df, [9], f"{tmp_path}/out")
    assert_same_rows(
        audit_df.drop("folder_date").collect(),
        [
            ("order_history", 2, 1, 1, Decimal(10), 0),
            ("alert_history", 2, 2, 0, Decimal(0), 0),
            ("order_files", 4, 1, 6, Decimal("2469135780246913.56"), 2),
        ],
    )
    partition_dir = tmp_path / day_path("out/raw/orders", START, "")
    (visible_file,), (hidden_file,) = list_data_files(
        partition_dir
    ), partition_dir.glob("_part*")
    assert sorted(read_file_lines(visible_file)) == sorted(
        [*visible_lines[:5], f"[{other_user_line}]"]
    )
    assert read_file_lines(hidden_file) == hidden_lines[2:]
    review_df = spark.read.parquet(f"{tmp_path}/out/review").orderBy("line_no")
    assert [row.line for row in review_df.collect()] == review_lines

    cleaned_histories = {
        kind: load_history(spark, f"{tmp_path}/out", kind) for kind in KINDS
    }
    cleaned_files_df = read_history_files(spark, f"{tmp_path}/out/raw")
    rerun_audit_df = erase.erase_users(
        cleaned_histories, cleaned_files_df, [9], f"{tmp_path}/again"
    )
    assert {row.erased_rows for row in rerun_audit_df.collect()} == {0}


@pytest.mark.parametrize("users", [[9], []], ids=["one user", "nobody"])
def test_erasure_preserves_unrelated_duplicate_and_null_rows_per_history(
    spark, tmp_path, users
):
    to_keep = {
        ORDERS: [order(1, 2), order(2, None), order(None, None), dict.fromkeys(order())]
        * 2,
        ALERTS: [alert(2, None, razones=[None, "x"]), alert(None, None, detected_at=[])]
        * 2,
    }
    to_erase = {
        ORDERS: [order(1, None), order(1, None), order(None, 9)],
        ALERTS: [alert(1, 9), alert(1, 9), alert(3, None)],
    }
    # Synthetic lines in a file outside any daily partition.
    files_df = make_files_df(
        spark, ORDERS, {"orders/a.json": '{"orderId":3,"userId":9}\n{"orderId":2}'}
    )
    histories = make_histories(
        spark, *(to_keep[kind] + to_erase[kind] for kind in KINDS)
    )

    audit_df = erase.erase_users(histories, files_df, users, str(tmp_path))
    for kind, expected_df in (
        make_histories(spark, *to_keep.values()) if users else histories
    ).items():
        actual_df = load_history(spark, str(tmp_path), kind).select(
            *expected_df.columns
        )
        assert_same_rows(actual_df.collect(), expected_df.collect())
    counts = (
        audit_df.groupBy("source")
        .sum("erased_rows", "erased_by_order", "kept_rows")
        .collect()
    )
    erasure_counts = [
        ("order_history", 3, 2, 8),
        ("alert_history", 3, 1, 4),
        ("order_files", 1, 0, 1),
    ]
    noop_counts = [
        (source, 0, 0, erased + kept) for source, erased, _, kept in erasure_counts
    ]
    assert_same_rows(counts, erasure_counts if users else noop_counts)


def test_incomplete_erasure_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(erase, "_kept_lines", lambda lines_df, *_: lines_df)
    files_df = make_files_df(spark, ALERTS, {"alerts/_hidden": '{"userId":9}'})
    with pytest.raises(RuntimeError, match="are left"):
        erase.erase_users(make_histories(spark, [], []), files_df, [9], str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_retention_keeps_related_events_in_one_tier_and_preserves_metrics(
    spark, tmp_path
):
    def count_by_tier(store):
        counts = store.inventory().groupBy("kind", "tier").sum("row_count").collect()
        return {(kind, tier): count for kind, tier, count in counts}

    old = [
        order(1),
        order(2, total="30"),
        order(3),
        order(3),
        order(None),
        order(4, total=None),
    ]
    recent = [
        order(1, time=time_at(days=8)),
        order(5, total="7.77", time=time_at(days=10)),
    ]
    histories = make_histories(
        spark, old + recent, [alert(2), alert(None), alert(4, time=time_at(days=8))]
    )
    expected = {
        ("order", "live"): 4,
        ("order", "archived"): 1,
        ("order", "expired"): 3,
        ("alert", "live"): 1,
        ("alert", "archived"): 2,
    }
    for _ in range(2):
        retained = expire.apply_retention(histories, f"{tmp_path}/out", keep_days=3)
        assert count_by_tier(retained) == expected

    def reapply_retention(keep_days):
        live_histories = {kind: retained.rows(expire.LIVE, kind) for kind in KINDS}
        return expire.apply_retention(
            live_histories, f"{tmp_path}/out", keep_days, earlier=retained
        )

    assert count_by_tier(reapply_retention(3)) == expected
    assert count_by_tier(reapply_retention(2))["order", "expired"] == 5
    assert (
        retained.figures().first()
        == compute_headline_metrics(*histories.values()).first()
    )


def test_retention_that_would_change_metrics_is_not_published(
    spark, tmp_path, monkeypatch
):
    with_tiers = expire._with_tiers
    monkeypatch.setattr(
        expire,
        "_with_tiers",
        lambda *args: {k: v.limit(0) for k, v in with_tiers(*args).items()},
    )
    with pytest.raises(RuntimeError, match="would change the figures"):
        expire.apply_retention(make_histories(spark, [order()], []), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_surrogate_keys_are_stable_across_reruns_and_restarts(
    spark, tmp_path, monkeypatch
):
    first_batch = make_histories(
        spark, [order(1, 10), order(2, 9)], [alert(1, 9, razones=["b", "b"])]
    )
    second_batch = make_histories(
        spark,
        [order(user_id=2), order(user_id=None, total=None), order(user_id=10)],
        [alert(1, 9, razones=["b", "a", None, ""], folder_date=None)] * 2,
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(1, first_batch)
    monkeypatch.setattr(warehouse.alert_reasons, "update", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse.load(2, second_batch)
    restarted = Warehouse(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="load 2 must be finished"):
        restarted.load(3, second_batch)
    restarted.load(2, second_batch)
    restarted.load(1, first_batch)
    assert_same_rows(
        restarted.usage()
        .withColumn("order_amount", col("order_amount").cast("int"))
        .collect(),
        [
            ("day", 0, None, 2, 0, 2, 0),
            ("day", 1, "2026-03-02", 1, 5, 1, 40),
            ("user", 0, None, 2, 1, 0, 0),
            ("user", 1, "9", 1, 1, 3, 10),
            ("user", 2, "10", 1, 2, 0, 20),
            ("user", 3, "2", 2, 1, 0, 10),
            ("reason", 1, "b", 1, 0, 3, 0),
            ("reason", 2, "", 2, 0, 2, 0),
            ("reason", 3, "a", 2, 0, 2, 0),
        ],
    )


def test_compare_runs_needs_only_output_files(spark, tmp_path):
    headers = {
        "batch-report-csv": "totalOrders,totalAlerts,percentageOrdersWithAlerts,"
        "averageOrderTotal,averageItemCount",
        "top-users-by-alerts": "userId,alertCount",
        "highest-order-totals": "orderId,userId,total,createdAt",
        "alert-reason-frequency": "razon,count",
    }
    runs = {
        "old": [
            "3,2,50.0,1.25E7,1.0",
            ",4\n5,3\n6,1",
            "1,1,9.00,\n1,1,8.00,\n2,1,,",
            "x,2\nx,1",
        ],
        "new": ["4,2,50.0,1.25E7,1.0", ",4\n7,3\n5,3", "1,1,9.00,\n2,1,,", 'x,3\n"",1'],
    }
    for run, bodies in runs.items():
        for (report_dir, header), body in zip(headers.items(), bodies, strict=True):
            write_files(tmp_path, {f"{run}/{report_dir}/a.csv": f"{header}\n{body}\n"})
    rows = compare_runs(
        spark, f"{tmp_path}/old", f"{tmp_path}/new", f"{tmp_path}/out"
    ).collect()
    assert len(rows) == 13
    assert_same_rows(
        (
            (row.item, row.difference, row.change)
            for row in rows
            if row.change != "same"
        ),
        [
            ("totalOrders", Decimal(1), "changed"),
            ("5", Decimal(0), "changed"),
            ("6", None, "left"),
            ("7", None, "entered"),
            ("2", None, "changed"),
            ("", None, "entered"),
        ],
    )

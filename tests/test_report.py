"""End-to-end tests for the batch report, from JSON input folders to output files."""

import itertools
import json

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    START,
    alert,
    make_alerts_df,
    as_line,
    time_at,
    list_data_files,
    day_path,
    read_file_lines,
    order,
    order_rows,
    write_files,
)
from tillwatch.jobs.report import (
    REASON_FREQUENCY,
    REPORT_OUTPUTS,
    WrittenReport,
    run_report,
    parse_top_n,
)
from tillwatch.plans.report.headline import compute_headline_metrics
from tillwatch.storage import Folder

ORDERS = [
    order(1, 5, "612.40", 9, time_at(microseconds=123_999)),
    order(2, None, "612.40", 2),
    order(3, 6, None, None),
]
ALERTS = [
    alert(1, 5, razones=["x", "x", None, ""]),
    alert(1, 5, razones=None),
    alert(None, None, razones=[]),
    alert(None, 6, razones=[' a,b "q" ']),
    alert(2, None, razones=["x"]),
]


@pytest.fixture
def report(spark, tmp_path):
    """Write one file per event, run the report, and return the lines of each output."""

    def run(orders, alerts, **options):
        for prefix, events in {"orders": orders, "alerts": alerts}.items():
            (tmp_path / prefix).mkdir(exist_ok=True)
            paths = (day_path(prefix, START, f"{i}.json") for i in range(len(events)))
            write_files(tmp_path, dict(zip(paths, map(as_line, events))))
        run_report(
            spark,
            f"{tmp_path}/orders",
            f"{tmp_path}/alerts",
            f"{tmp_path}/out",
            **options,
        )
        files = {
            out.name: list_data_files(tmp_path / "out" / out.name)
            for out in REPORT_OUTPUTS
        }
        assert all(len(parts) <= 1 for parts in files.values())
        return {
            name: read_file_lines(parts[0]) for name, parts in files.items() if parts
        }

    return run


def test_report_writes_five_single_file_outputs_in_rank_order(report):
    outputs = report(ORDERS, ALERTS)
    summary = {
        "totalOrders": 3,
        "totalAlerts": 5,
        "percentageOrdersWithAlerts": 100.0,
        "averageOrderTotal": 612.4,
        "averageItemCount": 5.5,
    }
    assert outputs == {
        "batch-report-json": [json.dumps(summary, separators=(",", ":"))],
        "batch-report-csv": [",".join(summary), "3,5,100.0,612.4,5.5"],
        "top-users-by-alerts": ["userId,alertCount", ",2", "5,2", "6,1"],
        "highest-order-totals": [
            "orderId,userId,total,createdAt",
            "1,5,612.40,2026-03-02T12:00:00.123Z",
            "2,,612.40,2026-03-02T12:00:00.000Z",
            "3,6,,2026-03-02T12:00:00.000Z",
        ],
        "alert-reason-frequency": ["razon,count", "x,3", '"",1', r'"a,b \"q\"",1'],
    }


def test_empty_histories_produce_zero_metrics_and_header_only_files(report):
    outputs = report([], [])
    assert outputs["batch-report-csv"][1] == "0,0,0.0,0.0,0.0"
    assert outputs["top-users-by-alerts"] == ["userId,alertCount"]
    assert outputs["highest-order-totals"] == ["orderId,userId,total,createdAt"]
    assert outputs["alert-reason-frequency"] == ["razon,count"]


def test_rerun_replaces_all_outputs_and_archives_previous_files(report, tmp_path):
    assert len(report(ORDERS[:1], ALERTS[:1], folders=REPORT_OUTPUTS[:-1])) == 4
    outputs = report(ORDERS, ALERTS, top_n="1")
    assert len(outputs) == 5
    assert outputs["top-users-by-alerts"] == ["userId,alertCount", ",2"]
    assert {path.name for path in (tmp_path / "out").iterdir()} == outputs.keys()
    assert len(list_data_files(tmp_path / "_replaced-out")) == 4


@pytest.mark.parametrize("failing", ["write", "swap"])
def test_failed_rerun_preserves_previous_report(report, tmp_path, monkeypatch, failing):
    def snapshot_output():
        return {
            path: path.is_file() and path.read_bytes()
            for path in tmp_path.glob("out/**/*")
        }

    def fail_once(*args, **kwargs):
        if next(call_counter) == 4:
            raise OSError("made-up crash")
        original_rename(*args, **kwargs)

    report(ORDERS[:1], ALERTS[:1])
    before = snapshot_output()
    original_rename = Folder.rename
    call_counter = itertools.count(1)
    if failing == "swap":
        monkeypatch.setattr(Folder, "rename", fail_once)
    else:
        monkeypatch.setattr("tillwatch.jobs.report.write_report_file", lambda *_: 1 / 0)
    with pytest.raises((OSError, ZeroDivisionError)):
        report(ORDERS, ALERTS)
    assert snapshot_output() == before


def test_undated_files_are_included_and_malformed_line_is_null_in_all_outputs(
    report, tmp_path
):
    # A synthetic line whose only JSON syntax error is in a field the summary does not read.
    malformed = '{"orderId":15,"total":900,"createdAt":[2026 3]}'
    write_files(tmp_path, {"orders/undated.json": malformed})
    outputs = report([order(1)], [])
    assert outputs["batch-report-csv"][1] == "2,0,0.0,10.0,1.0"
    assert outputs["highest-order-totals"][1:] == [
        "1,1,10.00,2026-03-02T12:00:00.000Z",
        ",,,",
    ]


def test_highest_order_totals_break_ties_by_order_id_across_files(report):
    max_total = "9999999999999999.99"
    ids = [*range(30, 0, -1), 2**63 - 1, -(2**63), None]
    orders = [
        order(id_, total=total) for id_ in ids for total in (max_total, f"-{max_total}")
    ]
    lines = report([*orders, order(0, total=None)], [], top_n=4)["highest-order-totals"]
    assert [line.split(",")[0] for line in lines[1:]] == ["", str(-(2**63)), "1", "2"]
    assert {line.split(",")[2] for line in lines[1:]} == {max_total}


def test_report_prints_twenty_untruncated_rows_and_writes_all_rows(report, capsys):
    alerts = [
        alert(user_id=n, razones=[f"{'long reason ' * 5}{n:02}"]) for n in range(30)
    ]
    outputs = report([], alerts, top_n=25)
    assert len(outputs["top-users-by-alerts"]) == 1 + 25
    assert len(outputs["alert-reason-frequency"]) == 1 + 30
    stdout = capsys.readouterr().out
    assert [event["razones"][0] in stdout for event in alerts] == [True] * 20 + [
        False
    ] * 10


def test_reasons_round_trip_through_csv_except_surrounding_whitespace(
    report, spark, tmp_path
):
    # Generate every string of up to three characters that need special handling in CSV.
    combinations = itertools.product(["", *'"\\,\n\r #ñ'], repeat=3)
    texts = sorted({"".join(chars) for chars in combinations})
    report([], [alert(razones=texts)])
    df = (
        WrittenReport(spark, f"{tmp_path}/out", 10)
        .read(REASON_FREQUENCY)
        .orderBy("position")
    )
    assert [row.razon for row in df.collect()] == [text.strip() for text in texts]


def test_missing_history_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_report(spark, str(tmp_path), f"{tmp_path}/missing", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_average_total_is_rounded_twice_and_alert_percentage_can_exceed_100(spark):
    # The mean is 1.0049999..., which rounds to 1.005000 and then to 1.01.
    orders = order_rows(spark, [order(total="1.00")] * 20_000 + [order(total="101.00")])
    assert (
        compute_headline_metrics(orders, make_alerts_df(spark, []))
        .first()
        .averageOrderTotal
        == 1.01
    )
    null_totals_df = order_rows(spark, ORDERS[2:] * 2)
    assert compute_headline_metrics(
        null_totals_df, make_alerts_df(spark, ALERTS)
    ).first() == (2, 5, 150.0, 0.0, 0.0)


@pytest.mark.parametrize("setting", [0, "-1", "abc", "2.5", None, "99999999999"])
def test_invalid_top_n_defaults_to_ten(setting):
    assert parse_top_n(setting) == 10

"""Test the CLI by running every directory-based job against a synthetic history."""

import json
import shutil

import pytest

from tests.builders import list_data_files, read_file_lines
from tillwatch import cli
from tillwatch.catalog import QUERIES


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("history")
    options = [
        "--ordersCount=200",
        "--daysSpan=2",
        "--baseDate=2026-04-24",
        "--chunkSize=50",
    ]
    cli.main(["synthesize", f"--outputBasePath={root}", *options], spark)
    return root


@pytest.fixture
def paths(history):
    return [
        f"--ordersPath={history}/orders-bulk/",
        f"--alertsPath={history}/alerts-bulk/",
    ]


def test_report(spark, paths, tmp_path):
    options = [f"--outputPath={tmp_path.as_uri()}", "--topN=3", "--unknown=1"]
    cli.main(["report", *paths, *options], spark)
    (summary_file,) = list_data_files(tmp_path / "batch-report-json")
    (totals_file,) = list_data_files(tmp_path / "highest-order-totals")
    assert json.loads(summary_file.read_text())["totalOrders"] == 200
    assert len(read_file_lines(totals_file)) == 1 + 3


def test_days(spark, paths, capsys):
    cli.main(["days", *paths, "--firstDay=2026-04-20", "--lastDay=2026-04-24"], spark)
    assert "|200 " in capsys.readouterr().out


def test_daily(spark, history, tmp_path, capsys):
    cli.main(["daily", f"--historyPath={history}", f"--outputPath={tmp_path}"], spark)
    assert "|2026-04-23 |1 " in capsys.readouterr().out


def test_compact(spark, history, tmp_path):
    cli.main(["compact", f"--historyPath={history}", f"--outputPath={tmp_path}"], spark)
    assert len(list_data_files(tmp_path / "history/orders-bulk")) == 2


def test_validate_can_rerun_with_output_in_history_directory(spark, history, tmp_path):
    shutil.copytree(history / "orders-bulk", tmp_path / "orders")
    for _ in range(2):
        cli.main(
            ["validate", f"--historyPath={tmp_path}", f"--outputPath={tmp_path}"], spark
        )
    assert spark.read.parquet(f"{tmp_path}/typed-orders").count() == 200
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 0


def test_ingest(spark, paths, tmp_path):
    cli.main(["ingest", *paths, f"--outputPath={tmp_path}"], spark)
    assert spark.read.parquet(f"{tmp_path}/typed-orders/table").count() == 200


def test_merge(spark, history, tmp_path, capsys):
    cli.main(["merge", f"--historyPath={history}", f"--outputPath={tmp_path}"], spark)
    assert "current-orders holds 200 rows" in capsys.readouterr().out


def test_stream(spark, paths, tmp_path, capsys):
    cli.main(
        ["stream", "--queryName=stream_summary", *paths, f"--outputPath={tmp_path}"],
        spark,
    )
    assert "|200 " in capsys.readouterr().out


def test_queries_run_on_tables_built_from_directories(spark, history, tmp_path):
    data_arg = f"--dataPath={tmp_path}/tables"
    result_path = f"{tmp_path}/result"
    cli.main(["tables", f"--historyPath={history}", data_arg], spark)
    cli.main(
        [
            "query",
            "--queryName=history_summary",
            data_arg,
            f"--resultPath={result_path}",
        ],
        spark,
    )
    assert spark.read.parquet(result_path).first().totalOrders == 200


def test_maintenance_commands_run_on_tables(spark, history, tmp_path, capsys):
    data_arg = f"--dataPath={tmp_path}/tables"
    output_arg = f"--outputPath={tmp_path}/out"
    cli.main(["tables", f"--historyPath={history}", data_arg], spark)
    cli.main(["load", data_arg, "--loadNumber=1", output_arg], spark)
    cli.main(["expire", data_arg, "--keepDays=1", output_arg], spark)
    cli.main(["erase", data_arg, "--userIds=1,2", output_arg], spark)
    assert all(
        (tmp_path / "out" / name).exists()
        for name in ("order-facts", "retained", "audit")
    )
    assert "expired" in capsys.readouterr().out


def test_compare(spark, paths, tmp_path, capsys):
    for top_n in ("1", "2"):
        cli.main(
            ["report", *paths, f"--outputPath={tmp_path}/{top_n}", f"--topN={top_n}"],
            spark,
        )
    compare_args = [f"--oldPath={tmp_path}/1", f"--newPath={tmp_path}/2"]
    cli.main(["compare", *compare_args, f"--outputPath={tmp_path}"], spark)
    assert capsys.readouterr().out.count("entered") == 2


def test_option_precedence_is_args_then_env_then_config_file(
    spark, tmp_path, monkeypatch
):
    config_path = tmp_path / "report.properties"
    config_path.write_text(
        "orders.path=file\nalerts.path=file\ntop.n = 5\n# output.path=file\n"
    )
    monkeypatch.setenv("TILLWATCH_ORDERS_PATH", "environment")
    monkeypatch.setenv("TILLWATCH_ALERTS_PATH", "environment")
    calls = []
    monkeypatch.setattr(cli, "run_report", lambda _, *settings: calls.append(settings))
    cli.main(["report", f"--config={config_path}", "--ordersPath=a=b"], spark)
    assert calls == [("a=b", "environment", "output", "5")]


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "--ordersPath=somewhere"])
    assert "report needs --alertsPath" in capsys.readouterr().err


def test_list(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)

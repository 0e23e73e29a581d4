"""Tests for reading JSON lines from folders and file rows. The malformed lines are synthetic."""

import datetime
import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    START,
    alert,
    as_line,
    time_at,
    day_path,
    make_files_df,
    order,
    write_files,
)
from tests.comparison import assert_same_rows
from tillwatch.events import ALERTS, ORDERS
from tillwatch.jobs.ingest import validate_files
from tillwatch.jobs.recover import recover_events
from tillwatch.sources.files import parse_file_events, read_history_files
from tillwatch.sources.folders import (
    read_events,
    read_events_between,
    read_lines,
    stream_events,
)
from tillwatch.sources.lines import parse_line_events

# Maps each input line to the non-null fields of its expected rows.
PARSE_CASES = {
    '{"total":12.345}': [{"total": Decimal("12.35")}],
    '{"total":-0.005}': [{"total": Decimal("-0.01")}],
    '{"total":"99.10","itemCount":"3"}': [{"total": Decimal("99.10")}],
    '{"total":1e3,"extra":1,"itemCount":2.0,"createdAt":"x"}': [
        {"total": Decimal("1000.00")}
    ],
    '{"orderId":6,"total":99999999999999999.1,"storedAt":[2026,4]}': [{"order_id": 6}],
    '{"orderId":"7","userId":7.0,"itemCount":3}': [{"item_count": 3}],
    '{"ORDERID":8,"inner":{"orderId":8},"userId":4}': [{"user_id": 4}],
    '{"createdAt":[2026,4,"x",1,1,1],"orderId":9}': [{"order_id": 9}],
    '{"orderId":10,"orderId":11,"userId":1,"userId":null}': [{"order_id": 11}],
    '{"orderId":1,"orderId":"x","userId":2}': [{"user_id": 2}],
    '{"orderId":7,"orderId":"7","total":"x","total":"1.5"}': [
        {"total": Decimal("1.50")}
    ],
    '{"eventType":"[a\\"]","createdAt":[1],"createdAt":"[1]"}': [
        {"event_type": '[a"]'}
    ],
    '{"orderId":15,"total":900,"createdAt":[2026 3],"userId":1}': [{}],
    '{"orderId":3,"total":5,"createdAt":[2026,x],"userId":3}': [{}],
    '{"orderId":16,"_fault":"none"}': [{"order_id": 16}],
    '{"storedAt":"2026-02-30 00:00:00","orderId":13}': [{"order_id": 13}],
    '{"storedAt":"2026-03-02T12:00:00.5"}': [{"stored_at": time_at(seconds=0.5)}],
    '{"orderId":14,"itemCount":3000000000}': [{"order_id": 14}],
    '[{"orderId":4},{"orderId":5}]': [{"order_id": 4}, {"order_id": 5}],
    '{"orderId":3} trailing': [{"order_id": 3}],
    '{"orderId":1}{"orderId":2}': [{"order_id": 1}],
    **dict.fromkeys(
        ["{bad", "{}", '"text"', "null", "123", '{"orderId":5,bad', "[1]"], [{}]
    ),
    **dict.fromkeys(["[]", "", " \t"], []),
}
FIELDS = [field.column for field in ORDERS.fields]
ORDER_FILE = day_path("orders", START, "a.json")


@pytest.fixture(params=["folders", "file rows", "stream"])
def read_orders(request, spark, tmp_path):
    """Write files and read them back with one of three readers, whose results must match."""

    def write_and_read(files):
        write_files(tmp_path, files)
        if request.param == "folders":
            return read_events(spark, ORDERS, f"{tmp_path}/orders")
        if request.param == "stream":
            writer = stream_events(spark, ORDERS, f"{tmp_path}/orders").writeStream
            writer = writer.option("checkpointLocation", f"{tmp_path}/checkpoint")
            writer.trigger(availableNow=True).start(
                f"{tmp_path}/rows"
            ).awaitTermination()
            return spark.read.parquet(f"{tmp_path}/rows")
        return parse_file_events(read_history_files(spark, str(tmp_path)), ORDERS)

    return write_and_read


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_value_nulls_field_and_malformed_line_nulls_row(
    read_orders, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    df = read_orders({ORDER_FILE: "\n".join(PARSE_CASES)}).select(*FIELDS)
    expected = [
        [row.get(name) for name in FIELDS]
        for rows in PARSE_CASES.values()
        for row in rows
    ]
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("column", FIELDS)
def test_column_pruning_does_not_change_parsed_values(spark, tmp_path, column):
    write_files(tmp_path, {ORDER_FILE: "\n".join(PARSE_CASES)})
    df = parse_line_events(read_lines(spark, [str(tmp_path)]), ORDERS, [column]).select(
        column
    )
    expected = [[row.get(column)] for rows in PARSE_CASES.values() for row in rows]
    assert_same_rows(df.collect(), expected)


def test_files_outside_date_partitions_have_null_folder_date(read_orders):
    df = read_orders(
        {ORDER_FILE: "{}", "orders/undated.json": "{}\n{}", "orders/more/a": "{}"}
    )
    assert_same_rows(
        df.select("folder_date").collect(), [(START.date(),), *[(None,)] * 3]
    )


def test_line_truncated_at_any_position_parses_to_null_row(read_orders):
    line = as_line(order())
    truncated_lines = [line[:length] for length in range(1, len(line))]
    df = read_orders({ORDER_FILE: "\n".join(truncated_lines)}).select(*FIELDS)
    assert df.collect() == [(None,) * len(FIELDS)] * len(truncated_lines)


def test_hidden_files_are_skipped_and_all_line_endings_are_supported(read_orders):
    files = {
        "_a.json": "{}",
        ".b.json": "{}",
        "c.txt": "{}\r{}\r\n{}\n{}",
        "d.json": "",
    }
    df = read_orders(
        {day_path("orders", START, name): text for name, text in files.items()}
    )
    assert df.select("folder_date").collect() == [(START.date(),)] * 4


def test_empty_history_returns_no_rows_and_missing_history_raises(spark, tmp_path):
    assert read_events(spark, ORDERS, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_events(spark, ORDERS, f"{tmp_path}/missing")
    with pytest.raises(FileNotFoundError):
        read_history_files(spark, str(tmp_path))


def test_date_range_read_prunes_partitions(spark, tmp_path):
    write_files(
        tmp_path,
        {day_path("orders", time_at(days=n), "a.json"): "{}" for n in (-3, -2, 0, 1)},
    )
    start_date = datetime.date(2026, 2, 28)
    end_date = datetime.date(2026, 3, 2)
    df = read_events_between(spark, ORDERS, f"{tmp_path}/orders", start_date, end_date)
    assert len(df.inputFiles()) == 2
    assert_same_rows(df.select("folder_date").collect(), [(start_date,), (end_date,)])


def test_validation_loads_valid_lines_and_quarantines_invalid_lines(spark, tmp_path):
    valid = as_line(order(1))
    invalid = as_line(order(2, None, created_at=[2026, 13, 1, 0, 0, 0]))
    mixed = f"[{as_line(order(3))},{invalid}]"
    files_df = make_files_df(
        spark, ORDERS, {ORDER_FILE: "\n".join([valid, "", mixed, "{junk"])}
    )
    outputs = validate_files(files_df, str(tmp_path))
    assert spark.read.parquet(outputs.orders_path).select("order_id").collect() == [
        (1,)
    ]
    assert spark.read.parquet(outputs.alerts_path).count() == 0
    assert_same_rows(
        spark.read.parquet(outputs.quarantine_path).collect(),
        [
            ("order", ORDER_FILE, 3, mixed, ["userId", "createdAt"]),
            ("order", ORDER_FILE, 4, "{junk", ["unreadable"]),
        ],
    )


def test_malformed_orders_are_recovered_with_original_values(spark):
    originals = [order(order_id, 70, "12.50", 3) for order_id in range(9)]
    lines = [as_line(event) for event in originals]
    malformed = [
        lines[0],
        json.dumps(json.loads(lines[1]), indent=2).replace("\n", "\r\n"),
        lines[2] + lines[3],
        lines[4].replace('"userId":70', '"user_id":"70"').replace(":3,", ":3.0,"),
        lines[5].replace("orderId", "OrderID").replace("storedAt", "stored_at"),
        lines[6][: lines[6].index(".5")],
        lines[7].replace(":3,", ":3.5,"),
        lines[8][:30],
    ]
    df = recover_events(
        make_files_df(spark, ORDERS, {ORDER_FILE: "\n".join(malformed)}), ORDERS
    )
    expected = [
        (2, "pretty_printed", originals[1]),
        (19, "run_together", originals[3]),
        (20, "unfit_fields", originals[4]),
        (21, "unfit_fields", originals[5]),
        (
            22,
            "cut_off",
            originals[6] | dict.fromkeys(["total", "item_count", "created_at"]),
        ),
    ]
    assert_same_rows(
        df.select("line_no", "fault", *FIELDS).collect(),
        [
            (*metadata, *(event[name] for name in FIELDS))
            for *metadata, event in expected
        ],
    )


def test_malformed_objects_inside_arrays_are_recovered(spark):
    exact_total = "1234567890123456.78"
    lines = [
        as_line(order(order_id, 70, exact_total, event_type="}],"))
        for order_id in range(8)
    ]
    wrong_type = lines[1].replace(":70", ':"70"')
    malformed = [
        f" [{lines[0]}, {wrong_type},{lines[2]}]",
        f"[{lines[3]},{lines[4][:-9]}",
        f"[{lines[5]}]{lines[6]}",
    ]
    df = recover_events(
        make_files_df(spark, ORDERS, {ORDER_FILE: "\n".join(malformed)}), ORDERS
    )
    expected = [
        (1, "unfit_fields", 1),
        (2, "cut_off", 3),
        (2, "cut_off", 4),
        (3, "run_together", 6),
    ]
    assert_same_rows(
        df.select("line_no", "fault", "order_id", "user_id", "total").collect(),
        [(*row, 70, Decimal(exact_total)) for row in expected],
    )


def test_reasons_containing_json_delimiters_are_recovered_as_text(spark):
    reasons = ['}{"orderId":9}', "]"]
    lines = [as_line(alert(order_id, razones=reasons)) for order_id in range(3)]
    malformed = [
        lines[0],
        lines[1].replace("razones", "motivos"),
        lines[2][:-5],
        as_line(alert(3, razones="only one")),
    ]
    files_df = make_files_df(
        spark, ALERTS, {day_path("alerts", START, "a.json"): "\n".join(malformed)}
    )
    df = recover_events(files_df, ALERTS).select("order_id", "razones")
    assert_same_rows(df.collect(), [(1, reasons), (2, reasons), (3, ["only one"])])

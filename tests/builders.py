"""Builders for test event rows, file rows and data directories. All data is synthetic."""

import datetime
import json
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.events import ALERTS, ORDERS, EventKind
from tillwatch.sources.files import add_file_metadata

# A Monday.
START = datetime.datetime(2026, 3, 2, 12)

_COMMON_COLUMNS = {
    "order_id": pa.int64(),
    "user_id": pa.int64(),
    "event_type": pa.string(),
    "stored_at": pa.timestamp("us", "UTC"),
    "total": pa.decimal128(18, 2),
    "folder_date": pa.date32(),
}
_TIME_ARRAY_TYPE = pa.list_(pa.int32())
_FILE_COLUMNS = {
    "file_path": pa.string(),
    "modified_at": pa.timestamp("us", "UTC"),
    "file_text": pa.string(),
}
TABLE_COLUMNS = {
    "order_history": _COMMON_COLUMNS
    | {"item_count": pa.int32(), "created_at": _TIME_ARRAY_TYPE},
    "alert_history": _COMMON_COLUMNS
    | {"razones": pa.list_(pa.string()), "detected_at": _TIME_ARRAY_TYPE},
    "order_files": _FILE_COLUMNS,
    "alert_files": _FILE_COLUMNS,
    "orders": {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_totalprice": pa.float64(),
        "o_orderdate": pa.timestamp("us"),
    },
    "lineitem": {"l_orderkey": pa.int64()},
}


def time_at(**offset: float) -> datetime.datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + datetime.timedelta(**offset)


def time_array(time: datetime.datetime) -> list[int]:
    return [*time.timetuple()[:6], time.microsecond * 1000]


def order(
    order_id=1, user_id=1, total="10.00", item_count=1, time=START, **other
) -> dict:
    order_fields = {
        "event_type": "CREATED",
        "item_count": item_count,
        "created_at": time_array(time),
    }
    return _make_event(order_id, user_id, total, time) | order_fields | other


def alert(
    order_id=1, user_id=1, total="10.00", razones=("x",), time=START, **other
) -> dict:
    alert_fields = {
        "event_type": "ALERT",
        "razones": razones,
        "detected_at": time_array(time),
    }
    return _make_event(order_id, user_id, total, time) | alert_fields | other


def _make_event(order_id, user_id, total, time) -> dict:
    amount = None if total is None else Decimal(total)
    ids = {"order_id": order_id, "user_id": user_id}
    return ids | {"total": amount, "stored_at": time, "folder_date": time.date()}


def as_line(event: Mapping) -> str:
    """Serialize an ``order`` or an ``alert`` as a JSON line."""
    kind = ORDERS if "item_count" in event else ALERTS
    members = (
        f'"{field.json_name}":{_as_json(event[field.column])}' for field in kind.fields
    )
    return "{" + ",".join(members) + "}"


def _as_json(value: object) -> str:
    if isinstance(value, Decimal):
        return str(value)
    return json.dumps(value, default=str, separators=(",", ":"))


def day_path(prefix: str, day: datetime.date, filename: str) -> str:
    return f"{prefix}/{day:year=%Y/month=%m/day=%d}/{filename}"


def order_rows(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return ORDERS.with_time(
        spark.createDataFrame(_to_arrow_table("order_history", rows))
    )


def make_alerts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return ALERTS.with_time(
        spark.createDataFrame(_to_arrow_table("alert_history", rows))
    )


def make_files_df(
    spark: SparkSession,
    kind: EventKind,
    text_by_path: Mapping[str, str],
    modified_at=START,
) -> DataFrame:
    rows = (
        dict(zip(_FILE_COLUMNS, (path, modified_at, text)))
        for path, text in text_by_path.items()
    )
    return add_file_metadata(
        spark.createDataFrame(_to_arrow_table("order_files", rows)), kind
    )


def table(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from space-separated column names, inferring types from the rows."""
    names = columns.split()
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows])
    )


def write_files(root: Path, text_by_path: Mapping[str, str]) -> None:
    for path, text in text_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())


def list_data_files(directory: Path | str) -> list[Path]:
    """List files recursively, excluding the hidden and metadata files that readers skip."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return sorted(path for path in files if not path.name.startswith(("_", ".")))


def read_file_lines(path: Path) -> list[str]:
    return path.read_bytes().decode().removesuffix("\n").split("\n")


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table as two Parquet files and return the directory. Omitted tables are empty."""
    for name in TABLE_COLUMNS:
        rows = list(tables.get(name, ()))
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                _to_arrow_table(name, rows[part::2]),
                data_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(data_dir)


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_COLUMNS[table_name]))

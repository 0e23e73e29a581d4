"""Parse raw files into typed rows and quarantine invalid lines."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    get,
    getbit,
    inline,
    least,
    lit,
    size,
    when,
)

from tillwatch.events import ALERTS, KINDS, ORDERS, EventKind
from tillwatch.functions.evaluation import evaluate_once
from tillwatch.functions.times import decode_time_array
from tillwatch.operators.stacking import union_by_name
from tillwatch.session import map_concurrently
from tillwatch.sinks.folders import unpack_files
from tillwatch.sources.files import (
    LINE_SOURCE_COLUMNS,
    explode_file_lines,
    filter_files_by_kind,
)
from tillwatch.sources.folders import read_events
from tillwatch.sources.lines import with_parsed_events
from tillwatch.sources.tables import load_all_files, load_files, load_history
from tillwatch.storage import replacing, scratch_path

UNREADABLE = "unreadable"


class ValidatedTables(NamedTuple):
    orders_path: str
    alerts_path: str
    quarantine_path: str


def with_validation_errors(lines: DataFrame, kind: EventKind) -> DataFrame:
    """Add each parsed line's ``problems``: ``unreadable``, or the names of its null fields."""
    field_names = [field.json_name for field in kind.fields]
    unreadable_bit = 1 << len(field_names)

    def build_error_mask(event: Column) -> Column:
        values = [event[name] for name in field_names]
        is_all_null = least(*(value.isNull() for value in values))
        values[-1] = decode_time_array(values[-1])
        null_mask = sum(
            value.isNull().cast("int") * (1 << bit) for bit, value in enumerate(values)
        )
        return when(is_all_null, unreadable_bit).otherwise(null_mask)

    # Higher-order functions are interpreted, so give the common single-event line a codegen path.
    combined_mask = aggregate(
        "events", lit(0), lambda acc, event: acc.bitwiseOR(build_error_mask(event))
    )
    error_mask = when(
        size("events") == 1, build_error_mask(get("events", 0))
    ).otherwise(combined_mask)
    null_fields = [
        when(getbit("faults", lit(bit)) == 1, name)
        for bit, name in enumerate(field_names)
    ]
    errors = (
        when(col("faults") == 0, array())
        .when(col("faults") >= unreadable_bit, array(lit(UNREADABLE)))
        .otherwise(array_compact(array(*null_fields)))
    )
    validated = lines.withColumn("faults", error_mask).withColumn(
        "faults", evaluate_once("faults")
    )
    return validated.withColumn("problems", errors).drop("faults")


def validate_files(files: DataFrame, output_path: str) -> ValidatedTables:
    """Split raw lines into typed tables and a quarantine table, overwriting all three.

    If any event on a line is invalid, the whole line is quarantined.
    """
    spark = files.sparkSession
    is_invalid = size("problems") > 0
    quarantine_columns = [
        "kind",
        "file_path",
        "line_no",
        col("line").alias("raw_line"),
        "problems",
    ]
    tables, quarantined = {}, []
    # Lines are parsed twice to avoid materializing an intermediate copy of the whole history.
    for kind in KINDS:
        lines = with_parsed_events(
            explode_file_lines(filter_files_by_kind(files, kind)), kind.fields
        )
        lines = with_validation_errors(lines, kind)
        events = lines.where(~is_invalid).select(*LINE_SOURCE_COLUMNS, inline("events"))
        tables[kind.typed_folder] = kind.from_json_names(events)
        quarantined.append(lines.where(is_invalid).select(quarantine_columns))
    tables["quarantine"] = union_by_name(*quarantined)
    with replacing(spark, output_path) as staging:
        map_concurrently(
            spark,
            lambda name: tables[name].write.parquet(f"{staging.path}/{name}"),
            tables,
        )
    return ValidatedTables(*(f"{output_path}/{name}" for name in tables))


def event_times(events: DataFrame, kind: EventKind, zones: dict[str, str]) -> DataFrame:
    """Decode each event's time array as local time in ``zones`` (output column to time zone)."""
    time_array = kind.time_array.column
    timestamps = [
        decode_time_array(time_array, zone).alias(name) for name, zone in zones.items()
    ]
    return events.select(lit(kind.name).alias("kind"), "order_id", *timestamps)


def _read_raw_history(spark: SparkSession, data_dir: str, kind: EventKind) -> DataFrame:
    history = unpack_files(
        load_files(spark, data_dir, kind), scratch_path(spark, "history")
    )
    events = read_events(spark, kind, history.path(kind))
    return events.select(*kind.decoded_fields(), "folder_date")


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order history as typed rows, including malformed lines and type mismatches."""
    return _read_raw_history(spark, data_dir, ORDERS)


def read_alert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw alert history as typed rows, with the reasons exactly as stored."""
    return _read_raw_history(spark, data_dir, ALERTS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid raw lines into typed tables, and return the invalid ones with their errors."""
    tables = validate_files(
        load_all_files(spark, data_dir), scratch_path(spark, "validated")
    )
    return spark.read.parquet(tables.quarantine_path)


def decode_local_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's local time to a timestamp, both as UTC and as New York time."""
    zones = {"utc_time": "UTC", "new_york_time": "America/New_York"}
    orders, alerts = (
        event_times(load_history(spark, data_dir, k), k, zones) for k in KINDS
    )
    return orders.unionByName(alerts)

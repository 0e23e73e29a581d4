"""Profile the raw files: folder inventory, duplicates across prefixes and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    count_if,
    explode,
    forall,
    from_json,
    least,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    size,
    substr,
    substring,
    transform,
    when,
)

from tillwatch.events import ALERTS, KINDS, ORDERS, EventKind
from tillwatch.functions.amounts import sum_or_zero
from tillwatch.operators.stacking import union_by_name
from tillwatch.sources.files import parse_file_events, explode_file_lines, split_lines
from tillwatch.sources.lines import (
    STRING_MARKER,
    is_filled,
    parse_line_objects,
    mark_strings,
)
from tillwatch.sources.tables import load_all_files, load_files

_TYPE_BY_INITIAL = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Compute file, byte and event counts and the last modification time per date folder.

    Hidden files are counted separately and excluded from all other metrics.
    """
    is_visible = ~col("hidden")
    lines = F.filter(split_lines("file_text"), is_filled)
    event_count = aggregate(
        lines,
        lit(0),
        lambda acc, line: acc + coalesce(array_size(parse_line_objects(line)), lit(1)),
    )
    return (
        files.withColumn("event_rows", when(is_visible, event_count))
        .groupBy("kind", "prefix", "folder_date")
        .agg(
            count_if("hidden").alias("hidden_files"),
            count_if(is_visible).alias("file_count"),
            count_if(col("event_rows") == 0).alias("empty_files"),
            sum_or_zero(when(is_visible, octet_length("file_text"))).alias(
                "byte_count"
            ),
            sum_or_zero("event_rows").alias("event_rows"),
            F.max(when(is_visible, col("modified_at"))).alias("last_modified"),
        )
    )


def compare_prefixes(files: DataFrame, kind: EventKind) -> DataFrame:
    """Count the events stored under both the live and bulk prefixes per day.

    Events are matched on order id, user id, total and event time; rows with a null order id are
    dropped. ``doubled_rows`` is the number of rows a report reading both prefixes double-counts.
    """
    live = col("live")
    bulk = col("bulk")
    prefix = col("prefix")
    return (
        parse_file_events(files, kind)
        .where(col("order_id").isNotNull())
        .groupBy("folder_date", "order_id", "user_id", "total", kind.time)
        .agg(
            count_if(prefix == kind.live_prefix).alias("live"),
            count_if(prefix == kind.bulk_prefix).alias("bulk"),
        )
        .groupBy(lit(kind.name).alias("kind"), "folder_date")
        .agg(
            F.sum(live).alias("live_rows"),
            F.sum(bulk).alias("bulk_rows"),
            count_if((live > 0) & (bulk > 0)).alias("shared_events"),
            F.sum(least(live, bulk)).alias("doubled_rows"),
        )
    )


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Count top-level fields by name and JSON type, with the first and last date each was seen.

    Objects are pre-aggregated by signature: their field names plus the first character of each
    value, which identifies its type. Only the few distinct signatures are then exploded.
    """
    first_chars = transform(map_values("object"), lambda value: substring(value, 1, 1))
    signatures = (
        _parse_json_objects(explode_file_lines(files))
        .withColumns(
            {"names": map_keys("object"), "initials": array_join(first_chars, "", "n")}
        )
        .groupBy("kind", "folder_date", "names", "initials")
        .count()
    )
    position = col("place")
    is_duplicate_key = array_contains(
        F.slice("names", position + 2, size("names")), col("name")
    )
    is_order = col("kind") == ORDERS.name
    return (
        signatures.select("*", posexplode("names").alias("place", "name"))
        .where(~is_duplicate_key)
        .groupBy(
            "kind",
            substr("name", lit(len(STRING_MARKER) + 1)).alias("field_name"),
            _json_type(substring("initials", position + 1, 1)).alias("json_type"),
        )
        .agg(
            F.sum("count").alias("occurrences"),
            F.min("folder_date").alias("first_date"),
            F.max("folder_date").alias("last_date"),
        )
        .withColumn(
            "in_schema",
            when(is_order, _is_known_field(ORDERS)).otherwise(_is_known_field(ALERTS)),
        )
    )


def _parse_json_objects(lines: DataFrame) -> DataFrame:
    """Parse objects into string maps, prefixing keys and string values with ``STRING_MARKER``."""
    objects = when(
        btrim("line", lit(" \t")).startswith("["),
        from_json("line", "array<map<string,string>>"),
    ).otherwise(array(from_json("line", "map<string,string>")))
    valid_objects = when(forall("objects", lambda obj: obj.isNotNull()), col("objects"))
    return (
        lines.withColumn("line", mark_strings("line"))
        .withColumn("objects", objects)
        .select("kind", "folder_date", explode(valid_objects).alias("object"))
    )


def _json_type(first_char: Column) -> Column:
    cases = (
        when(first_char == char, type_name)
        for char, type_name in _TYPE_BY_INITIAL.items()
    )
    return coalesce(*cases, lit("number"))


def _is_known_field(kind: EventKind) -> Column:
    return col("field_name").isin([field.json_name for field in kind.fields])


def history_folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file, byte and event counts and the latest arrival time per raw date folder."""
    return build_file_inventory(load_all_files(spark, data_dir))


def live_bulk_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events under both the live and bulk prefixes, which a combined report double-counts."""
    return union_by_name(
        *(compare_prefixes(load_files(spark, data_dir, kind), kind) for kind in KINDS)
    )


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and types producers send, exposing drift the fixed schemas hide."""
    return profile_json_fields(load_all_files(spark, data_dir))

"""Recover events that the fixed-schema reader parses as nulls or skips.

The report's parsing behavior must not change, so this job never modifies a history. It outputs
well-formed JSON lines that can be reviewed and replayed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from tillwatch.events import KINDS, EventKind, Field
from tillwatch.functions.evaluation import evaluate_once
from tillwatch.functions.layout import JSON_READ_OPTIONS, to_json_line
from tillwatch.operators.stacking import union_by_name
from tillwatch.sources.files import (
    LINE_END_PATTERN,
    explode_file_lines,
    filter_files_by_kind,
)
from tillwatch.sources.lines import (
    JSON_STRING_PATTERN,
    split_json_array,
    with_parsed_events,
)
from tillwatch.sources.tables import load_files

# Alternative field names used by producers. Matching always ignores case and underscores.
FIELD_ALIASES = {"razones": ("motivos", "reasons")}

_LINEAGE_COLUMNS = ("file_path", "line_no", "folder_date")
_JSON_VALUE_PATTERN = (
    rf'(?:{JSON_STRING_PATTERN}|\[(?:{JSON_STRING_PATTERN}|[^\]"]++)*+\]|[^,"\[{{]++)'
)
_COMPLETE_FIELDS_PATTERN = (
    rf"^\s*+\{{(?:\s*+{JSON_STRING_PATTERN}\s*+:\s*+{_JSON_VALUE_PATTERN}\s*+,)*+"
)
# Never matches valid JSON, even inside a string, where the quotes would be escaped.
_OBJECT_BOUNDARY_PATTERN = r'(?<=\})[ \t]*+(?=\{[ \t]*+"\w++"[ \t]*+:)'
_MULTILINE_OBJECT_PATTERN = (
    r"(?<![^\r\n])\{[ \t]*+(?:[\r\n]++[ \t][^\r\n]*+)++[\r\n]++\}"
)


def recover_events(files: DataFrame, kind: EventKind) -> DataFrame:
    """Return events with an order id and more recovered fields than the fixed-schema reader parses.

    ``fault`` is ``pretty_printed``, ``run_together``, ``cut_off`` or ``unfit_fields``. Values that
    the reader accepts are never changed, and possibly truncated values are never used. Every
    object in an array line is examined, including those before a truncation point.
    """
    field_names = [field.json_name for field in kind.fields]
    text = col("text")
    repaired_text = concat(
        btrim(regexp_extract(text, _COMPLETE_FIELDS_PATTERN, 0), lit(",")), lit("}")
    )
    parse_results = struct(
        from_json(text, kind.json_schema, JSON_READ_OPTIONS).alias("strict"),
        map_entries(_parse_string_map(text)).alias("entries"),
    )
    values = [
        coalesce(f"strict.{field.json_name}", _coerce_field(field)).alias(
            field.json_name
        )
        for field in kind.fields
    ]
    events = (
        _find_malformed_objects(filter_files_by_kind(files, kind), kind)
        .withColumn(
            "text",
            when(_parse_string_map(text).isNull(), repaired_text).otherwise(text),
        )
        .withColumn("readings", evaluate_once(parse_results))
        .select("*", "readings.*")
        .select(*_LINEAGE_COLUMNS, "fault", "known", *values)
        .where(
            col("orderId").isNotNull() & (_count_non_null(*field_names) > col("known"))
        )
    )
    return kind.from_json_names(events.drop("known"))


def _find_malformed_objects(files: DataFrame, kind: EventKind) -> DataFrame:
    """Return each incompletely parsed object's ``text`` and its parsed field count, ``known``."""
    line, pos = col("line"), col("place")
    is_array = line.rlike(r"^[ \t]*+\[")
    members = col("members")
    array_objects = concat(
        members["objects"], split(members["rest"], _OBJECT_BOUNDARY_PATTERN)
    )
    # The reader skips everything after the first JSON value on a line.
    is_skipped = pos >= size("events")
    is_malformed = (size("events") == 1) & get("events", 0).isNull()
    error_type = (
        when(is_malformed & (is_array | ~is_skipped), "cut_off")
        .when(is_skipped, "run_together")
        .otherwise("unfit_fields")
    )
    parsed_count = _count_non_null(
        *(f"read.{field.json_name}" for field in kind.fields)
    )
    single_line_objects = (
        with_parsed_events(explode_file_lines(files), kind.fields)
        .withColumn("members", evaluate_once(when(is_array, split_json_array(line))))
        .withColumn(
            "texts",
            when(is_array, array_objects).otherwise(
                split(line, _OBJECT_BOUNDARY_PATTERN)
            ),
        )
        .select("*", posexplode("texts").alias("place", "text"))
        .withColumn("read", get("events", pos))
        .select(
            *_LINEAGE_COLUMNS,
            "text",
            error_type.alias("fault"),
            parsed_count.alias("known"),
        )
        .where((col("known") < len(kind.fields)) & col("text").rlike(r"^\s*\{"))
    )
    return union_by_name(_extract_multiline_objects(files), single_line_objects)


def _extract_multiline_objects(files: DataFrame) -> DataFrame:
    """Extract multiline JSON objects with their starting line numbers."""
    objects = regexp_extract_all("file_text", lit(_MULTILINE_OBJECT_PATTERN), 0)
    object_newlines, gap_newlines = (
        regexp_count(name, lit(LINE_END_PATTERN)) for name in ("text", "gap")
    )
    cumulative_newlines = F.sum(gap_newlines + object_newlines).over(
        Window.partitionBy("file_path").orderBy("place")
    )
    return (
        files.where(~col("hidden") & col("file_text").rlike(_MULTILINE_OBJECT_PATTERN))
        .withColumns(
            {"text": objects, "gap": split("file_text", _MULTILINE_OBJECT_PATTERN)}
        )
        .select("*", posexplode(arrays_zip("text", "gap")).alias("place", "found"))
        .select("file_path", "folder_date", "place", "found.*")
        .where(col("text").isNotNull())
        .withColumn("line_no", cumulative_newlines - object_newlines + 1)
        .select(
            *_LINEAGE_COLUMNS,
            "text",
            lit("pretty_printed").alias("fault"),
            lit(0).alias("known"),
        )
    )


def _coerce_field(field: Field) -> Column:
    """Look up a field by name or alias, and cast it where the conversion is lossless."""
    aliases = [field.json_name.lower(), *FIELD_ALIASES.get(field.json_name, ())]
    key_pattern = f"(?i)^(?:{'|'.join(aliases)})$"
    matches = F.filter(
        "entries", lambda entry: replace(entry["key"], lit("_")).rlike(key_pattern)
    )
    text = try_element_at(matches, lit(-1))["value"]
    match field.sql_type:
        case "int" | "bigint":
            return regexp_extract(text, r"^(-?\d+)(?:\.0+)?$", 1).try_cast(
                field.sql_type
            )
        case "timestamp":
            return concat(text, lit("Z")).try_cast("timestamp")
        case "array<string>":
            wrapped_scalar = when(~text.rlike(r"^[\[{]"), array(text))
            return coalesce(wrapped_scalar, from_json(text, field.sql_type))
        case "array<int>":
            return from_json(text, field.sql_type)
        case _:
            return text.try_cast(field.sql_type)


def _parse_string_map(text: Column) -> Column:
    return from_json(text, "map<string,string>")


def _count_non_null(*columns: str) -> Column:
    return sum(col(name).isNotNull().cast("int") for name in columns)


def recover_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events the report loses to malformed lines and schema mismatches, as JSON lines."""
    lines = (
        recover_events(load_files(spark, data_dir, kind), kind).select(
            lit(kind.name).alias("kind"),
            *_LINEAGE_COLUMNS,
            "fault",
            "order_id",
            to_json_line(kind).alias("line"),
        )
        for kind in KINDS
    )
    return union_by_name(*lines)

"""The event line parser shared by the folder, file row and streaming readers.

Only a line's first JSON value is parsed. An object yields one event, and an array of objects one
per element. Any other line is malformed and yields one null event. Duplicate keys take the last
value, and an invalid value nulls only its own field. These rules hold for any field selection.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    btrim,
    col,
    concat,
    concat_ws,
    forall,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)

from tillwatch.events import EventKind, Field
from tillwatch.functions.evaluation import evaluate_once
from tillwatch.functions.layout import JSON_READ_OPTIONS

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
STRING_MARKER = "s"

_CORRUPT_RECORD_COLUMN = "_fault"


def is_filled(line: Column) -> Column:
    """Return whether a line contains anything other than spaces and tabs."""
    return line.startswith("{") | line.rlike(r"[^ \t]")


def parse_line_objects(line: Column | str) -> Column:
    """Return an array with one empty struct per JSON object, or null if the line is malformed."""
    # Spark tolerates errors inside the fields it parses, so use a schema with no fields.
    objects = from_json(line, "array<struct<>>")
    return when(forall(objects, lambda obj: obj.isNotNull()), objects)


def mark_strings(line: Column | str) -> Column:
    """Prefix every JSON string and key with a marker, so "7" and 7 differ when read as strings."""
    return regexp_replace(line, f'"({JSON_STRING_PATTERN[1:]})', f'"{STRING_MARKER}$1')


def with_parsed_events(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each ``line`` into an ``events`` array of structs that use the fields' JSON names."""
    parsed, events = _build_parse_columns(tuple(fields))
    return (
        lines.withColumn("attempt", parsed)
        .withColumn("events", evaluate_once(events))
        .drop("attempt")
    )


def parse_line_events(
    lines: DataFrame, kind: EventKind, columns: Sequence[str] = ()
) -> DataFrame:
    """Parse lines into event rows, keeping every input column except ``line``.

    Pass only the required ``columns`` to avoid converting the others.
    """
    parsed, events = _build_parse_columns(kind.fields_for(columns))
    passthrough_columns = [name for name in lines.columns if name != "line"]
    rows = lines.withColumn("attempt", parsed).select(
        *passthrough_columns, inline(events)
    )
    return kind.from_json_names(rows)


def split_json_array(line: Column) -> Column:
    """Split a line that starts a JSON array into the raw text of its ``objects`` and the ``rest``.

    ``rest`` is the text after the array or, if the line is truncated, its incomplete last object.
    """
    tokens = regexp_extract_all(
        line, lit(rf'{JSON_STRING_PATTERN}|"[\s\S]*|[^"\[\]{{}}]++|[\s\S]'), 0
    )

    def make_state(objects: Column, rest: Column, depth: Column) -> Column:
        return struct(
            objects.alias("objects"), rest.alias("rest"), depth.alias("depth")
        )

    def consume_token(acc: Column, token: Column) -> Column:
        objects = acc["objects"]
        depth = acc["depth"]
        buffer = concat(acc["rest"], token)
        delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        array_closed = make_state(objects, lit(""), lit(None).cast("int"))
        object_closed = make_state(array_append(objects, buffer), lit(""), lit(1))
        return (
            when(depth.isNull(), make_state(objects, buffer, depth))
            .when((depth == 1) & (delta == -1), array_closed)
            .when((depth == 2) & (delta == -1), object_closed)
            .otherwise(
                make_state(
                    objects,
                    when(depth + delta > 1, buffer).otherwise(""),
                    depth + delta,
                )
            )
        )

    initial_state = make_state(array().cast("array<string>"), lit(""), lit(0))
    return aggregate(
        tokens, initial_state, consume_token, lambda acc: acc.dropFields("depth")
    )


@functools.cache
def _build_parse_columns(fields: tuple[Field, ...]) -> tuple[Column, Column]:
    """Build the fast-path ``attempt`` column and the events column. Few lines need the fallback."""
    schema = ", ".join(f"{field.json_name} {field.sql_type}" for field in fields)
    options = JSON_READ_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    parsed = col("attempt")
    is_valid = parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()
    event = struct(
        *(parsed[field.json_name].alias(field.json_name) for field in fields)
    )
    events = when(is_valid, array(event)).otherwise(
        _parse_events_fallback(fields, schema)
    )
    return (
        from_json("line", f"{schema}, {_CORRUPT_RECORD_COLUMN} string", options),
        events,
    )


def _parse_events_fallback(fields: Sequence[Field], schema: str) -> Column:
    """Parse events from a line that is not an object, is malformed, or has an invalid value.

    Spark keeps a duplicate key's last valid value, so each key's final value is checked separately.
    """
    names = [field.json_name for field in fields]
    typed_events = from_json("line", f"array<struct<{schema}>>", JSON_READ_OPTIONS)
    string_schema = ", ".join(f"{STRING_MARKER}{name} string" for name in names)
    last_values = from_json(mark_strings("line"), f"array<struct<{string_schema}>>")

    def format_json_member(name: str, text: Column) -> Column:
        unmarked = to_json(array(substr(text, lit(len(STRING_MARKER) + 1))))
        value = when(
            text.startswith(STRING_MARKER), btrim(unmarked, lit("[]"))
        ).otherwise(text)
        return concat(lit(f'"{name}":'), value)

    def parse_last_values(raw_values: Column) -> Column:
        members = concat_ws(
            ",",
            *(
                format_json_member(name, raw_values[STRING_MARKER + name])
                for name in names
            ),
        )
        return from_json(concat(lit("{"), members, lit("}")), schema, JSON_READ_OPTIONS)

    def nullify_invalid_fields(event: Column, reparsed: Column) -> Column:
        values = (
            when(reparsed[name].isNotNull(), event[name]).alias(name) for name in names
        )
        return struct(*values)

    events = zip_with(
        typed_events, transform(last_values, parse_last_values), nullify_invalid_fields
    )
    return when(parse_line_objects("line").isNotNull(), events).otherwise(
        array(lit(None))
    )

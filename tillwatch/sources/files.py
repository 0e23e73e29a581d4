"""Raw history files as rows, for jobs that need each event's source file and line number.

A *file row* holds ``file_path`` (starting at the prefix), ``modified_at`` and the whole
``file_text``, plus path-derived metadata: ``kind``, ``prefix``, ``folder_date`` and ``hidden``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    split,
    substring_index,
    transform,
    when,
)

from tillwatch.events import KINDS, EventKind
from tillwatch.functions.layout import date_of_path, is_hidden, prefix_of_path
from tillwatch.operators.stacking import union_by_name
from tillwatch.sources.lines import is_filled, parse_line_events
from tillwatch.storage import Folder

FILE_SCHEMA = "file_path string, modified_at timestamp, file_text string"
LINE_SOURCE_COLUMNS = ("file_path", "line_no", "prefix", "folder_date")
LINE_END_PATTERN = r"\r\n?|\n"

# An encoding in which every byte is one character.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def add_file_metadata(files: DataFrame, kind: EventKind) -> DataFrame:
    """Add the event kind and path-derived metadata columns to a DataFrame of raw files."""
    return files.withColumns(
        {
            "kind": lit(kind.name),
            "prefix": prefix_of_path("file_path"),
            "folder_date": date_of_path("file_path"),
            "hidden": is_hidden("file_path"),
        }
    )


def read_files(
    spark: SparkSession, kind: EventKind, root: str, prefix: str
) -> DataFrame:
    """Read the files under ``root/prefix`` as file rows. Spark skips hidden and zero-byte files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    relative_path = substring_index("path", f"/{prefix}/", -1)
    files = reader.load(f"{root}/{prefix}").select(
        concat(lit(f"{prefix}/"), relative_path).alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("file_text"),
    )
    return add_file_metadata(files, kind)


def read_history_files(spark: SparkSession, root: str) -> DataFrame:
    """Read order and alert file rows from the live and bulk prefixes that exist under ``root``."""
    folder = Folder(spark, root)
    prefixes = [
        (kind, name) for kind in KINDS for name in (kind.live_prefix, kind.bulk_prefix)
    ]
    dfs = [
        read_files(spark, kind, root, name)
        for kind, name in prefixes
        if folder.exists(name)
    ]
    if not dfs:
        raise FileNotFoundError(f"{root} holds no order or alert history")
    return union_by_name(*dfs)


def filter_files_by_kind(files: DataFrame, kind: EventKind) -> DataFrame:
    return files.where(col("kind") == kind.name)


def split_lines(column: str) -> Column:
    """Split text into lines on LF, CRLF or CR, preserving blank lines and the original bytes."""
    text = col(column)
    # Splitting decodes the text, which would replace any bytes that are not valid UTF-8.
    raw_lines = transform(
        split(decode(text.cast("binary"), _SINGLE_BYTE_ENCODING), LINE_END_PATTERN),
        lambda line: encode(line, _SINGLE_BYTE_ENCODING).cast("string"),
    )
    return (
        when(~is_valid_utf8(text), raw_lines).when(
            text.contains("\r"), split(text, LINE_END_PATTERN)
        )
        # Splitting on a single character needs no regular expression and is five times as fast.
        .otherwise(split(text, "\n"))
    )


def line_lengths(column: str) -> Column:
    """Return the byte length of each non-blank line, without decoding the text as UTF-8."""
    lines = split(
        decode(col(column).cast("binary"), _SINGLE_BYTE_ENCODING), LINE_END_PATTERN
    )
    return transform(F.filter(lines, is_filled), lambda line: length(line))


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode non-hidden files to one row per non-blank ``line``. ``line_no`` counts blanks too."""
    numbered_lines = posexplode(split_lines("file_text")).alias("line_no", "line")
    return (
        files.where(~col("hidden"))
        .select("*", numbered_lines)
        .where(is_filled(col("line")))
        .withColumn("line_no", col("line_no").cast("bigint") + 1)
        .drop("file_text", "hidden")
    )


def parse_file_events(files: DataFrame, kind: EventKind) -> DataFrame:
    """Parse the files of one kind into event rows, each with its ``file_path`` and ``line_no``."""
    return parse_line_events(
        explode_file_lines(filter_files_by_kind(files, kind)).select(
            *LINE_SOURCE_COLUMNS, "line"
        ),
        kind,
    )

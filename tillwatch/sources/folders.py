"""Readers for JSON Lines events in ``year=/month=/day=`` partitions, local or in an object store.

Schemas are fixed and parsing is permissive: an invalid value nulls its own field, and a malformed
line becomes a row of nulls, which reports count like any other. Files outside day partitions are
read too, with a null ``folder_date``. Batch reads also include ``file_path``; filtering on it
prunes whole files.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.events import EventKind
from tillwatch.functions.layout import date_of_path, format_day_partition
from tillwatch.sources.lines import is_filled, parse_line_events
from tillwatch.storage import Folder


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every non-blank ``line`` under ``paths``, with its ``folder_date`` and ``file_path``."""
    return _non_blank_lines(
        spark.read.format("text").option("recursiveFileLookup", True).load(list(paths))
    )


def read_events(spark: SparkSession, kind: EventKind, path: str) -> DataFrame:
    """Read all events under a path. A missing path is an error; an empty one returns no rows."""
    return parse_line_events(read_lines(spark, [path]), kind)


def read_events_between(
    spark: SparkSession,
    kind: EventKind,
    path: str,
    first_day: datetime.date,
    last_day: datetime.date,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read the events in an inclusive range of day partitions, without listing other partitions."""
    root = Folder(spark, path)
    if not root.exists():
        raise FileNotFoundError(path)
    offsets = range((last_day - first_day).days + 1)
    names = (
        format_day_partition(first_day + datetime.timedelta(days=offset))
        for offset in offsets
    )
    partition_paths = [f"{root.path}/{name}" for name in names if root.exists(name)]
    return parse_line_events(read_lines(spark, partition_paths), kind, columns)


def stream_events(
    spark: SparkSession,
    kind: EventKind,
    path: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the events under a path, including late-arriving files in old partitions."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        # By default Spark ignores files timestamped over a week before the newest it has seen.
        maxFileAge="36500d",
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return parse_line_events(
        _non_blank_lines(reader.text(path)).drop("file_path"), kind
    )


def _non_blank_lines(text_df: DataFrame) -> DataFrame:
    path = col("_metadata.file_path")
    lines = text_df.select(
        col("value").alias("line"), date_of_path(path).alias("folder_date"), path
    )
    return lines.where(is_filled(col("line")))

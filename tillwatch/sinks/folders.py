"""Writers for event histories stored as JSON Lines in ``year=/month=/day=`` partitions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length

from tillwatch.events import KINDS, EventKind
from tillwatch.functions.layout import (
    CHUNK_SIZE,
    DAY_PARTITION_COLUMNS,
    JSON_WRITE_OPTIONS,
    date_of_path,
    day_partition_columns,
)
from tillwatch.session import map_concurrently
from tillwatch.storage import Folder, replacing, unique_name


def write_events(
    events: DataFrame, kind: EventKind, path: str, chunk_size: int = CHUNK_SIZE
) -> None:
    """Write events as a new history, partitioned by ``folder_date``.

    Rows are rebalanced by day; otherwise every task would write to every partition. Spark splits
    a skewed day across several tasks.
    """
    (
        events.select(*kind.stored_fields(), "folder_date")
        .hint("rebalance", "folder_date")
        .select("*", *day_partition_columns("folder_date"))
        .drop("folder_date")
        .write.options(**JSON_WRITE_OPTIONS, maxRecordsPerFile=chunk_size)
        .partitionBy(*DAY_PARTITION_COLUMNS)
        .json(path)
    )


def write_bulk_history(
    spark: SparkSession,
    events: Mapping[EventKind, DataFrame],
    root: str,
    chunk_size: int = CHUNK_SIZE,
) -> dict[EventKind, str]:
    """Replace ``orders-bulk`` and ``alerts-bulk`` under ``root`` and return their paths."""
    with replacing(spark, root) as staging:

        def write(kind: EventKind) -> None:
            write_events(
                events[kind], kind, f"{staging.path}/{kind.bulk_prefix}", chunk_size
            )

        map_concurrently(spark, write, events)
    return {kind: f"{root.rstrip('/')}/{kind.bulk_prefix}" for kind in events}


def append_events_once(
    events: DataFrame, kind: EventKind, path: str, staging_path: str
) -> None:
    """Idempotently append events to a history, exactly once per ``staging_path``.

    Files are staged and marked complete before being moved into the history. A retry moves any
    files left by an interrupted call. Only data files reach the history, so staging is transparent
    to its readers and other writers.
    """
    history, staging = (
        Folder(events.sparkSession, location) for location in (path, staging_path)
    )
    if not staging.names("complete"):
        attempt = unique_name("attempt")
        write_events(events, kind, f"{staging.path}/{attempt}")
        staging.touch(f"complete/{attempt}")
    (attempt,) = staging.names("complete")
    # Spark's file names include a unique write id, so they cannot collide with existing files.
    for file in staging.files(attempt):
        staging.rename(file, file.removeprefix(f"{attempt}/"), into=history)


def move_partitions_to_prefixes(folder: Folder, source_dir: str, root: str) -> None:
    """Move the ``kind=/prefix=`` partitions written by Spark to plain prefixes under ``root``."""
    folder.create(root)
    for kind in KINDS:
        kind_dir = f"{source_dir}/kind={kind.name}"
        for name in folder.names(kind_dir):
            prefix = name.removeprefix("prefix=")
            if prefix in (".", "..") or folder.exists(f"{root}/{prefix}"):
                prefix = f"{kind.name}-{prefix}"
            folder.rename(f"{kind_dir}/{name}", f"{root}/{prefix}")


def count_written_lines(
    spark: SparkSession, path: str, parent_columns: Sequence[str] = ()
) -> DataFrame:
    """Read day partitions back as plain text and count the lines, bytes and files in each.

    ``parent_columns`` names the partition columns above the day partitions, if there are any.
    """
    if any("=" in name for name in Folder(spark, path).names()):
        schema = ", ".join(
            f"{name} string"
            for name in ("value", *parent_columns, *DAY_PARTITION_COLUMNS)
        )
        lines = spark.read.schema(schema).text(path)
    else:
        lines = spark.read.text(path).withColumns(
            dict.fromkeys(parent_columns, lit(""))
        )
    file_stats = lines.groupBy(
        *parent_columns, col("_metadata.file_path").alias("file_path")
    ).agg(count("*").alias("lines"), F.sum(octet_length("value")).alias("bytes"))
    return file_stats.groupBy(
        *parent_columns, date_of_path("file_path").alias("folder_date")
    ).agg(
        F.sum("lines").alias("line_count"),
        F.sum("bytes").alias("byte_count"),
        count("*").alias("file_count"),
        F.max("lines").alias("max_file_lines"),
    )


@dataclass(frozen=True)
class UnpackedFiles:
    """The location of the day partitions written by ``unpack_files``."""

    spark: SparkSession
    root: str

    def path(self, kind: EventKind, prefix: str | None = None) -> str:
        """Return the history path for a kind or one of its prefixes, creating it if missing."""
        path = f"{self.root}/kind={kind.name}" + (f"/prefix={prefix}" if prefix else "")
        Folder(self.spark, path).create()
        return path


def unpack_files(
    files: DataFrame, root: str, keep_prefixes: bool = False
) -> UnpackedFiles:
    """Append file rows to the day partitions under ``root``, for jobs that read folders.

    Lines of non-hidden files are written unchanged, but small files in a partition are compacted.
    """
    parent_columns = ["kind", "prefix"] if keep_prefixes else ["kind"]
    (
        files.where(~col("hidden"))
        .hint("rebalance", *parent_columns, "folder_date")
        .select(*parent_columns, *day_partition_columns("folder_date"), "file_text")
        .write.mode("append")
        .partitionBy(*parent_columns, *DAY_PARTITION_COLUMNS)
        .text(root)
    )
    return UnpackedFiles(files.sparkSession, root)

"""Compact a history's single-event files into fewer, larger files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, count, lit, size, xxhash64

from tillwatch.functions.amounts import sum_or_zero
from tillwatch.functions.layout import (
    CHUNK_SIZE,
    DAY_PARTITION_COLUMNS,
    day_partition_columns,
)
from tillwatch.operators.chunks import gather_full_chunks
from tillwatch.operators.stacking import union_by_name
from tillwatch.sinks.folders import move_partitions_to_prefixes, count_written_lines
from tillwatch.sources.files import explode_file_lines, line_lengths
from tillwatch.sources.tables import load_all_files
from tillwatch.storage import materialize, replacing, scratch_path, unique_name

PARTITION_KEYS = ("kind", "prefix", "folder_date")
HISTORY_DIR = "history"


class CompactionResult(NamedTuple):
    root: str
    folders: DataFrame


def compact_files(
    files: DataFrame, output_path: str, chunk_size: int = CHUNK_SIZE
) -> CompactionResult:
    """Copy every non-blank line, unchanged, into the fewest files of at most ``chunk_size`` lines.

    The output preserves the source prefixes and day partitions. It is staged and replaces
    ``output_path/history`` only if its line and byte counts match the source, so a failed run
    leaves the previous output intact.
    """
    spark = files.sparkSession
    with replacing(spark, output_path) as staging:
        chunks_dir = unique_name("chunks")
        _write_chunks(files, f"{staging.path}/{chunks_dir}", chunk_size)
        counts = count_written_lines(
            spark, f"{staging.path}/{chunks_dir}", ["kind", "prefix"]
        )
        stats = materialize(_reconcile_counts(files, counts))
        if not stats.where(
            "source_lines != line_count OR source_bytes != byte_count"
        ).isEmpty():
            raise RuntimeError(
                "the compacted lines and bytes do not add up to the source's"
            )
        move_partitions_to_prefixes(staging, chunks_dir, HISTORY_DIR)
        staging.discard_own(chunks_dir)
    return CompactionResult(
        f"{output_path}/{HISTORY_DIR}", stats.drop("source_lines", "source_bytes")
    )


def _write_chunks(files: DataFrame, root: str, chunk_size: int) -> None:
    origin_hash = xxhash64("file_path", "line_no").alias("origin")
    lines = explode_file_lines(files).select(*PARTITION_KEYS, "line", origin_hash)
    (
        gather_full_chunks(lines, PARTITION_KEYS, chunk_size, lot="origin")
        .select("kind", "prefix", *day_partition_columns("folder_date"), "line")
        .write.option("maxRecordsPerFile", chunk_size)
        .partitionBy("kind", "prefix", *DAY_PARTITION_COLUMNS)
        .text(root)
    )


def _reconcile_counts(files: DataFrame, output_counts: DataFrame) -> DataFrame:
    """Return file, line and byte counts per partition for both the source and the output."""
    byte_count = aggregate(
        "lengths", lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    source_counts = (
        files.where(~col("hidden"))
        .withColumn("lengths", line_lengths("file_text"))
        .select(
            *PARTITION_KEYS, size("lengths").alias("lines"), byte_count.alias("bytes")
        )
    )
    return (
        union_by_name(source_counts, output_counts.fillna({"prefix": ""}))
        .groupBy(*PARTITION_KEYS)
        .agg(
            count("lines").alias("files_before"),
            sum_or_zero("lines").alias("source_lines"),
            sum_or_zero("bytes").alias("source_bytes"),
            sum_or_zero("line_count").alias("line_count"),
            sum_or_zero("byte_count").alias("byte_count"),
            sum_or_zero("file_count").alias("files_after"),
        )
    )


def compact_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw files in each partition and compare file counts before and after."""
    return compact_files(
        load_all_files(spark, data_dir), scratch_path(spark, "compacted")
    ).folders

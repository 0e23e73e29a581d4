"""Incremental ingestion of JSON event files into typed, date-partitioned tables."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillwatch.events import KINDS, EventKind
from tillwatch.functions.amounts import amount_sum
from tillwatch.session import map_concurrently
from tillwatch.sinks.folders import UnpackedFiles, unpack_files
from tillwatch.sources.folders import stream_events
from tillwatch.sources.tables import load_all_files
from tillwatch.storage import scratch_path
from tillwatch.streaming.job import StreamJob, streaming_session
from tillwatch.streaming.replay import NUM_BATCHES


def ingest_history(
    spark: SparkSession,
    kind: EventKind,
    history_path: str,
    path: str,
    max_files_per_batch: int | None = None,
) -> StreamJob:
    """Append every file's event rows, exactly once, to a Parquet table partitioned by day."""
    table_path = f"{path}/table"
    events = stream_events(
        streaming_session(spark), kind, history_path, max_files_per_batch
    )
    writer = (
        events.writeStream.format("parquet")
        .partitionBy("folder_date")
        .options(path=table_path)
    )
    reader = spark.read.schema(events.schema)
    return StreamJob(spark, path, writer, lambda: reader.parquet(table_path))


def compute_daily_control_totals(events: DataFrame, kind: EventKind) -> DataFrame:
    """Compute control totals for each date partition of a typed event table."""
    return events.groupBy(lit(kind.name).alias("kind"), "folder_date").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        amount_sum("total").alias("total_sum"),
        count(kind.time).alias("timed_rows"),
        F.max(kind.time).alias("last_event_time"),
    )


def _split_by_arrival_time(files: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split files into batches covering equal intervals of modification time."""
    mtime = col("modified_at")
    first, last = files.agg(
        unix_micros(F.min(mtime)), unix_micros(F.max(mtime))
    ).first()
    if first is None:
        return [files]
    boundaries = (
        first + (last + 1 - first) * i // num_batches for i in range(num_batches + 1)
    )
    intervals = itertools.pairwise(
        timestamp_micros(lit(micros)) for micros in boundaries
    )
    return [files.where((mtime >= start) & (mtime < end)) for start, end in intervals]


def stream_ingest_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files in arrival order, across restarts, and return daily control totals."""
    history = UnpackedFiles(spark, scratch_path(spark, "history"))
    jobs = [
        ingest_history(spark, k, history.path(k), scratch_path(spark, k.name))
        for k in KINDS
    ]
    for batch in _split_by_arrival_time(load_all_files(spark, data_dir), NUM_BATCHES):
        unpack_files(batch, history.root)
        map_concurrently(spark, StreamJob.catch_up, jobs)
    order_totals, alert_totals = (
        compute_daily_control_totals(job.result(), kind)
        for job, kind in zip(jobs, KINDS)
    )
    return order_totals.unionByName(alert_totals)

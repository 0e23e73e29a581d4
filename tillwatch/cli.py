"""Reporting, load testing, maintenance and analytics for a shop's order and risk-alert histories.

Options not set on the command line fall back to environment variables (--ordersPath as
TILLWATCH_ORDERS_PATH), then to the --config file (as orders.path).
"""

import datetime
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.catalog import QUERIES, STREAM_JOBS
from tillwatch.dispatch import dispatch
from tillwatch.events import ALERTS, KINDS, ORDERS
from tillwatch.jobs.compact import compact_files
from tillwatch.jobs.compare import compare_runs
from tillwatch.jobs.erase import erase_users
from tillwatch.jobs.expire import KEEP_DAYS, apply_retention
from tillwatch.jobs.incremental import DailySummaryJob
from tillwatch.jobs.ingest import validate_files
from tillwatch.jobs.merge import merge_files
from tillwatch.jobs.report import run_report, summarise_days
from tillwatch.jobs.synthesize import HistoryShape, synthesize_history
from tillwatch.jobs.tables import build_tables
from tillwatch.jobs.warehouse import Warehouse
from tillwatch.session import map_concurrently
from tillwatch.sources.files import read_history_files
from tillwatch.sources.folders import stream_events
from tillwatch.sources.tables import load_all_files, load_history
from tillwatch.streaming.ingest import ingest_history
from tillwatch.streaming.job import StreamJob, streaming_session


def report(
    spark: SparkSession,
    *,
    orders_path: str,
    alerts_path: str,
    output_path: str = "output",
    top_n: str | None = None,
) -> None:
    """Write and print the summary and three rankings for the JSON order and alert histories."""
    run_report(spark, orders_path, alerts_path, output_path, top_n)


def synthesize(
    spark: SparkSession,
    *,
    output_base_path: str = "generated-data",
    orders_count: str | None = None,
    user_count: str | None = None,
    alert_rate: str | None = None,
    seed: str | None = None,
    base_date: str | None = None,
    days_span: str | None = None,
    chunk_size: str | None = None,
) -> None:
    """Generate a synthetic history of any size for load testing."""
    history_config = HistoryShape.from_settings(
        orders_count, user_count, alert_rate, seed, base_date, days_span, chunk_size
    )
    synthesize_history(spark, output_base_path, history_config)


def days(
    spark: SparkSession,
    *,
    orders_path: str,
    alerts_path: str,
    first_day: str,
    last_day: str,
) -> None:
    """Print the summary for a date range, reading only the matching day partitions."""
    date_range = map(datetime.date.fromisoformat, (first_day, last_day))
    summarise_days(spark, orders_path, alerts_path, *date_range).show(truncate=False)


def compare(
    spark: SparkSession, *, old_path: str, new_path: str, output_path: str
) -> None:
    """Compare the outputs of two report runs, save the result and print the differences."""
    comparison = compare_runs(spark, old_path, new_path, output_path)
    comparison.where("change != 'same'").orderBy("report", "new_position").show(
        truncate=False
    )


def daily(spark: SparkSession, *, history_path: str, output_path: str) -> None:
    """Incrementally update the daily summary table from files added since the last run."""
    job = DailySummaryJob(spark, output_path)
    job.run(read_history_files(spark, history_path))
    job.summary.read().orderBy("folder_date", ascending=False).show(truncate=False)


def compact(spark: SparkSession, *, history_path: str, output_path: str) -> None:
    """Write a compacted copy of a history with fewer, larger files."""
    compaction = compact_files(read_history_files(spark, history_path), output_path)
    print(f"Compacted into {compaction.root}")


def validate(spark: SparkSession, *, history_path: str, output_path: str) -> None:
    """Write valid history lines to typed tables and quarantine the invalid ones."""
    result = validate_files(read_history_files(spark, history_path), output_path)
    spark.read.parquet(result.quarantine_path).groupBy("kind").count().show()


def merge(spark: SparkSession, *, history_path: str, output_path: str) -> None:
    """Upsert a history into tables of latest order versions and deduplicated alerts."""
    for table in merge_files(read_history_files(spark, history_path), output_path):
        print(f"{table.path} holds {table.read().count()} rows")


def ingest(
    spark: SparkSession,
    *,
    orders_path: str,
    alerts_path: str,
    output_path: str,
    interval: str | None = None,
) -> None:
    """Ingest new files into typed tables by day, once or at an interval such as "5 minutes"."""
    history_paths = {ORDERS: orders_path, ALERTS: alerts_path}
    jobs = [
        ingest_history(spark, kind, path, f"{output_path}/{kind.typed_folder}")
        for kind, path in history_paths.items()
    ]
    _run_streams(spark, jobs, interval)


def stream(
    spark: SparkSession,
    *,
    query_name: str,
    orders_path: str,
    alerts_path: str,
    output_path: str,
    interval: str | None = None,
) -> None:
    """Update a streaming query's output table from new files, once or at an interval."""
    if query_name not in STREAM_JOBS:
        raise SystemExit(f"the streaming queries are {', '.join(STREAM_JOBS)}")
    build_job, kinds = STREAM_JOBS[query_name]
    paths = {ORDERS: orders_path, ALERTS: alerts_path}
    streams = (
        stream_events(streaming_session(spark), kind, paths[kind]) for kind in kinds
    )
    job = build_job(*streams, f"{output_path}/{query_name}")
    _run_streams(spark, [job], interval)
    job.result().show(truncate=False)


def tables(spark: SparkSession, *, history_path: str, data_path: str) -> None:
    """Convert a history into the Parquet tables that the queries read."""
    build_tables(read_history_files(spark, history_path), data_path)


def load(
    spark: SparkSession, *, data_path: str, load_number: str, output_path: str
) -> None:
    """Load the history tables into fact and dimension tables as a numbered batch."""
    histories = {kind: load_history(spark, data_path, kind) for kind in KINDS}
    Warehouse(spark, output_path).load(int(load_number), histories)


def expire(
    spark: SparkSession,
    *,
    data_path: str,
    output_path: str,
    keep_days: str = str(KEEP_DAYS),
) -> None:
    """Split the history tables into retention tiers: live rows, archive and daily aggregates."""
    histories = {kind: load_history(spark, data_path, kind) for kind in KINDS}
    retained = apply_retention(histories, output_path, int(keep_days))
    retained.inventory().groupBy("kind", "tier").sum("row_count").show()


def erase(
    spark: SparkSession, *, data_path: str, user_ids: str, output_path: str
) -> None:
    """Copy the tables, excluding events for a comma-separated list of user IDs."""
    histories = {kind: load_history(spark, data_path, kind) for kind in KINDS}
    ids_to_erase = [int(user_id) for user_id in user_ids.split(",")]
    audit = erase_users(
        histories, load_all_files(spark, data_path), ids_to_erase, output_path
    )
    audit.groupBy("source").sum("erased_rows", "kept_rows").show()


def query(
    spark: SparkSession,
    *,
    query_name: str,
    data_path: str,
    result_path: str | None = None,
) -> None:
    """Run a query on a data directory and print the first rows or save the result as Parquet."""
    if query_name not in QUERIES:
        raise SystemExit(
            f"there is no query {query_name!r}; the list command shows them all"
        )
    result = QUERIES[query_name](spark, data_path)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=False)


def list_queries() -> None:
    """Print the name and description of every query."""
    for name, query_fn in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query_fn)}")


COMMANDS = {
    "report": report,
    "synthesize": synthesize,
    "days": days,
    "compare": compare,
    "daily": daily,
    "compact": compact,
    "validate": validate,
    "merge": merge,
    "ingest": ingest,
    "stream": stream,
    "tables": tables,
    "load": load,
    "expire": expire,
    "erase": erase,
    "query": query,
    "list": list_queries,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run a command using the given SparkSession, or start one if needed."""
    dispatch("tillwatch", __doc__, COMMANDS, arguments, spark)


def _run_streams(
    spark: SparkSession, jobs: Sequence[StreamJob], interval: str | None
) -> None:
    if interval is None:
        map_concurrently(spark, StreamJob.catch_up, jobs)
        return
    for job in jobs:
        job.start(interval)
    spark.streams.awaitAnyTermination()

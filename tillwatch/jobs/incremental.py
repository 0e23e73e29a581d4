"""Incrementally update the daily headline metrics from new and late-arriving files."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.events import ORDERS
from tillwatch.functions.amounts import AMOUNT_SUM_TYPE
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.report import headline
from tillwatch.sinks.table import VersionedTable, day_partitions
from tillwatch.sources.files import explode_file_lines
from tillwatch.sources.lines import with_parsed_events
from tillwatch.sources.tables import load_all_files
from tillwatch.storage import materialize, scratch_path

RUN_CUTOFFS = (
    datetime.datetime(2026, 3, 23, tzinfo=datetime.UTC),
    datetime.datetime(2026, 3, 30, tzinfo=datetime.UTC),
)

_FILE_KEY = ["kind", "file_path"]
_COUNTED_FIELDS = ORDERS.fields_for(["order_id", "total", "item_count"])
# A ledger row either records a processed file, or holds partial aggregates and a null file_path.
_LEDGER_SCHEMA = (
    "run int, kind string, file_path string, folder_date date, order_id bigint, "
    f"order_rows bigint, total_sum {AMOUNT_SUM_TYPE}, total_rows bigint, item_sum bigint, "
    "item_rows bigint, event_rows bigint"
)


class DailySummaryJob:
    """Incrementally updates a table of daily metrics from unprocessed files.

    A ledger records each processed file and its partial aggregates in one atomic update, so every
    file is parsed and counted exactly once. The summary is then refreshed from the ledger for the
    dates that changed. Either step is skipped if it has already completed, so an interrupted run
    can simply be restarted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = VersionedTable(
            spark, f"{path}/ledger", (), _LEDGER_SCHEMA, day_partitions()
        )
        self.summary = VersionedTable(spark, f"{path}/summary", key=["folder_date"])

    @property
    def due_run(self) -> int:
        """The next run number, starting at 1. An interrupted run keeps its number."""
        return max(self.summary.version, 0) + 1

    def run(self, files: DataFrame) -> None:
        """Process any new files in ``files``."""
        self.record_files(files)
        self.refresh_summary()

    def record_files(self, files: DataFrame) -> None:
        """Add new files to the ledger. Content older than the oldest new file is not read."""
        processed = self.ledger.read().where(col("file_path").isNotNull())
        file_metadata = files.select(*_FILE_KEY, "folder_date", "modified_at")
        new_files = materialize(file_metadata.join(processed, _FILE_KEY, "anti"))
        min_modified_micros = new_files.agg(unix_micros(F.min("modified_at"))).first()[
            0
        ]
        if min_modified_micros is not None:
            recent_files = files.where(
                col("modified_at") >= timestamp_micros(lit(min_modified_micros))
            )
            entries = union_by_name(
                _aggregate_daily_totals(
                    recent_files.join(new_files, _FILE_KEY, "semi")
                ),
                new_files.drop("modified_at"),
            )
            self.ledger.update(entries.withColumn("run", lit(self.due_run)))

    def refresh_summary(self) -> None:
        """Recompute the dates that received rows in this run, and commit the run."""
        run_number = self.due_run
        date_col = col("folder_date")
        aggregates = self.ledger.read().where(col("file_path").isNull())
        changed_dates = (
            aggregates.where(col("run") == run_number).select(date_col).distinct()
        )
        dates = {row.folder_date for row in changed_dates.collect()}
        affected = aggregates.where(
            date_col.isin(dates - {None}) | (date_col.isNull() & lit(None in dates))
        )
        is_order = col("kind") == ORDERS.name
        alerts = headline.aggregate_alerts_by_order(
            affected.where(~is_order), ["folder_date"], "event_rows"
        )
        refreshed = (
            union_by_name(affected.where(is_order), alerts)
            .groupBy(date_col)
            .agg(lit(run_number).alias("last_run"), *headline.figures())
        )
        self.summary.update(refreshed, version=run_number)


def _aggregate_daily_totals(files: DataFrame) -> DataFrame:
    """Aggregate order events by day, and alert events by day and order id."""
    events = with_parsed_events(explode_file_lines(files), _COUNTED_FIELDS).select(
        "kind", "folder_date", inline("events").alias("order_id", "total", "item_count")
    )
    alerted_id = when(col("kind") != ORDERS.name, col("order_id")).alias("order_id")
    return (
        events.select(
            "kind", "folder_date", alerted_id, *headline.order_metric_columns()
        )
        .groupBy("kind", "folder_date", "order_id")
        .agg(
            count("*").alias("event_rows"),
            *headline.sum_metrics(*headline.ORDER_METRICS),
        )
    )


def incremental_daily_summary(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime.datetime] = RUN_CUTOFFS,
) -> DataFrame:
    """Build the daily metrics in three runs by file arrival time, restarting the second midway."""
    files = load_all_files(spark, data_dir)
    first_batch, second_batch = (
        files.where(col("modified_at") < cutoff) for cutoff in cutoffs
    )
    path = scratch_path(spark, "daily-summary")
    DailySummaryJob(spark, path).run(first_batch)
    DailySummaryJob(spark, path).record_files(second_batch)
    restarted_job = DailySummaryJob(spark, path)
    restarted_job.run(second_batch)
    restarted_job.run(files)
    return restarted_job.summary.read()

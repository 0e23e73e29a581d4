"""Entry points that run the batch report on the raw files of a data directory.

The report reads date-partitioned directories, so the file tables are first unpacked into scratch
space.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwatch.events import ALERTS, KINDS, ORDERS
from tillwatch.jobs.report import REPORT_OUTPUTS, TOP_USERS, run_report, summarise_days
from tillwatch.sinks.folders import unpack_files
from tillwatch.sources.tables import load_all_files
from tillwatch.storage import scratch_path


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report on all raw files and return the summary that it wrote."""
    history = unpack_files(
        load_all_files(spark, data_dir), scratch_path(spark, "history")
    )
    output_path = scratch_path(spark, "report")
    return run_report(
        spark, history.path(ORDERS), history.path(ALERTS), output_path
    ).summary()


def batch_report_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: write a partial report, rerun on all files and return the rankings."""
    files = load_all_files(spark, data_dir)
    history = unpack_files(files, scratch_path(spark, "history"), keep_prefixes=True)
    output_path = scratch_path(spark, "report")
    live_paths = [history.path(kind, kind.live_prefix) for kind in KINDS]
    run_report(spark, *live_paths, output_path, folders=REPORT_OUTPUTS[:-1])
    return run_report(
        spark, history.path(ORDERS), history.path(ALERTS), output_path
    ).rankings()


def batch_report_by_prefix(
    spark: SparkSession, data_dir: str, live_top_n: str = "25", bulk_top_n: str = "-1"
) -> DataFrame:
    """Run separate live and bulk reports, each with its own output path and top-N limit."""
    files = load_all_files(spark, data_dir)
    history = unpack_files(files, scratch_path(spark, "history"), keep_prefixes=True)

    def run_for_prefixes(
        name: str, orders_prefix: str, alerts_prefix: str, top_n: str
    ) -> DataFrame:
        paths = history.path(ORDERS, orders_prefix), history.path(ALERTS, alerts_prefix)
        report = run_report(spark, *paths, scratch_path(spark, f"{name}-report"), top_n)
        top_user_count = report.read(TOP_USERS).agg(count("*")).scalar()
        return report.summary().select(
            lit(name).alias("run"),
            lit(report.top_n).alias("top_n"),
            top_user_count.alias("top_user_rows"),
            "*",
        )

    live_summary = run_for_prefixes(
        "live", ORDERS.live_prefix, ALERTS.live_prefix, live_top_n
    )
    return live_summary.unionByName(
        run_for_prefixes("bulk", ORDERS.bulk_prefix, ALERTS.bulk_prefix, bulk_top_n)
    )


def date_range_summary(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = datetime.date(2026, 3, 27),
    last_day: datetime.date = datetime.date(2026, 4, 2),
) -> DataFrame:
    """Compute headline metrics for a date range, reading only the matching partitions."""
    files = load_all_files(spark, data_dir).where(
        col("folder_date").between(first_day, last_day)
    )
    history = unpack_files(files, scratch_path(spark, "history"))
    return summarise_days(
        spark, history.path(ORDERS), history.path(ALERTS), first_day, last_day
    )

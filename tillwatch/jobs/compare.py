"""Compare the outputs of two published report runs."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, when

from tillwatch.events import ALERTS, ORDERS
from tillwatch.functions.amounts import AMOUNT_SUM_TYPE
from tillwatch.jobs.report import (
    HIGHEST_TOTALS,
    RANKING_OUTPUTS,
    SUMMARY_CSV,
    WrittenReport,
    run_report,
)
from tillwatch.operators.stacking import union_by_name
from tillwatch.sinks.folders import unpack_files
from tillwatch.sources.tables import load_all_files
from tillwatch.storage import replacing, scratch_path

COMPARISON_TABLE = "comparison"
OLD_RUN_TIME = datetime.datetime(2026, 3, 30, tzinfo=datetime.UTC)


def compare_runs(
    spark: SparkSession, old_path: str, new_path: str, output_path: str
) -> DataFrame:
    """Diff two report runs, overwrite ``output_path/comparison`` and return that table.

    Only the two report directories are read. The table has one row per metric, user, order and
    reason in either run, with its rank and value in both and a change type of ``entered``,
    ``left``, ``changed`` or ``same``.
    """
    runs = {"old": old_path, "new": new_path}
    run_dfs = [
        _flatten_report(WrittenReport(spark, runs[run])).withColumn("run", lit(run))
        for run in runs
    ]

    def run_col(run: str, column: str) -> Column:
        return when(col("run") == run, col(column))

    def aggregate_value(run: str) -> Column:
        # Items can repeat: multiple versions of an order, or reasons that differ only in
        # leading or trailing whitespace.
        is_total = col("report") == HIGHEST_TOTALS.name
        return when(is_total, F.max(run_col(run, "value"))).otherwise(
            F.sum(run_col(run, "value"))
        )

    positions = [
        F.min(run_col(run, "position")).alias(f"{run}_position") for run in runs
    ]
    values = [
        aggregate_value(run).cast(AMOUNT_SUM_TYPE).alias(f"{run}_value") for run in runs
    ]
    presence_flags = [bool_or(col("run") == run).alias(f"in_{run}") for run in runs]
    is_unchanged = expr("old_position <=> new_position AND old_value <=> new_value")
    change_type = (
        when(~col("in_old"), "entered")
        .when(~col("in_new"), "left")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    comparison = (
        union_by_name(*run_dfs)
        .groupBy("report", "item")
        .agg(*positions, *values, *presence_flags)
        .withColumn(
            "difference", (col("new_value") - col("old_value")).cast(AMOUNT_SUM_TYPE)
        )
        .withColumn("change", change_type)
        .drop("in_old", "in_new")
    )
    with replacing(spark, output_path) as staging:
        comparison.write.parquet(f"{staging.path}/{COMPARISON_TABLE}")
    return spark.read.schema(comparison.schema).parquet(
        f"{output_path}/{COMPARISON_TABLE}"
    )


def _flatten_report(report: WrittenReport) -> DataFrame:
    """Flatten a run's outputs into rows of ``report``, ``item``, ``value`` and ``position``."""
    summary = report.read(SUMMARY_CSV).drop("position")
    summary = summary.select(
        *(col(name).cast(AMOUNT_SUM_TYPE) for name in summary.columns)
    )
    report_dfs = {
        SUMMARY_CSV.name: summary.unpivot([], summary.columns, "item", "value")
    }
    for ranking in RANKING_OUTPUTS:
        value_col, item_col, *_ = ranking.ranked_by
        report_dfs[ranking.name] = report.read(ranking).select(
            col(item_col).cast("string").alias("item"),
            col(value_col).cast(AMOUNT_SUM_TYPE).alias("value"),
            "position",
        )
    return union_by_name(
        *(df.withColumn("report", lit(name)) for name, df in report_dfs.items())
    )


def compare_report_runs(
    spark: SparkSession, data_dir: str, old_run_time: datetime.datetime = OLD_RUN_TIME
) -> DataFrame:
    """Run the report before and after new files arrive and compare the results."""
    files = load_all_files(spark, data_dir)
    root = scratch_path(spark, "runs")
    is_before_cutoff = col("modified_at") < old_run_time
    for run, file_filter in {"old": is_before_cutoff, "new": ~is_before_cutoff}.items():
        history = unpack_files(files.where(file_filter), f"{root}/history")
        run_report(spark, history.path(ORDERS), history.path(ALERTS), f"{root}/{run}")
    return compare_runs(spark, f"{root}/old", f"{root}/new", root)

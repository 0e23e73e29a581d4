"""Batch report job: compute a summary and three rankings from JSON order and alert histories."""

import datetime
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    get,
    least,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tillwatch.events import ALERTS, ORDERS
from tillwatch.functions.amounts import AMOUNT_TYPE
from tillwatch.jobs.settings import parse_int
from tillwatch.operators.ranking import largest_first
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.report import headline, rankings
from tillwatch.plans.report.rankings import TOP_N
from tillwatch.session import map_concurrently
from tillwatch.sinks.reports import read_report_file, write_report_file
from tillwatch.sources.folders import read_events_between, read_lines
from tillwatch.sources.lines import parse_line_events
from tillwatch.storage import replacing

PRINTED_ROWS = 20
# Order files are hashed into this many buckets. Only about ``top_n`` buckets are read twice.
NUM_FILE_BUCKETS = 2048


class ReportOutput(NamedTuple):
    name: str
    file_format: str
    title: str
    schema: str
    ranked_by: tuple[str, ...] = ()


# Downstream consumers depend on the directory names and schemas of these five outputs.
SUMMARY_JSON = ReportOutput(
    "batch-report-json",
    "json",
    "Summary",
    "totalOrders bigint, totalAlerts bigint, percentageOrdersWithAlerts double, "
    "averageOrderTotal double, averageItemCount double",
)
SUMMARY_CSV = SUMMARY_JSON._replace(name="batch-report-csv", file_format="csv")
TOP_USERS = ReportOutput(
    "top-users-by-alerts",
    "csv",
    "Most alerted users",
    "userId bigint, alertCount bigint",
    rankings.USER_RANKING,
)
HIGHEST_TOTALS = ReportOutput(
    "highest-order-totals",
    "csv",
    "Largest orders",
    f"orderId bigint, userId bigint, total {AMOUNT_TYPE}, createdAt timestamp",
    rankings.ORDER_RANKING,
)
REASON_FREQUENCY = ReportOutput(
    "alert-reason-frequency",
    "csv",
    "Alert reasons",
    "razon string, count bigint",
    rankings.REASON_RANKING,
)
RANKING_OUTPUTS = (TOP_USERS, HIGHEST_TOTALS, REASON_FREQUENCY)
REPORT_OUTPUTS = (SUMMARY_JSON, SUMMARY_CSV, *RANKING_OUTPUTS)


@dataclass(frozen=True)
class WrittenReport:
    """Reader for the outputs of a completed report run."""

    spark: SparkSession
    path: str
    top_n: int = TOP_N

    def read(self, output: ReportOutput) -> DataFrame:
        path = f"{self.path}/{output.name}"
        df = read_report_file(self.spark, path, output.file_format, output.schema)
        # The CSV reader turns empty strings into nulls; reports never contain null strings.
        return df.fillna("")

    def summary(self) -> DataFrame:
        return self.read(SUMMARY_JSON).drop("position")

    def rankings(self) -> DataFrame:
        """Union the three rankings. The ``report`` column identifies each row's source output."""
        dfs = [
            self.read(output).withColumn("report", lit(output.name))
            for output in RANKING_OUTPUTS
        ]
        count = coalesce("count", "alertCount").alias("count")
        return union_by_name(*dfs).select(
            "report",
            "position",
            "orderId",
            "userId",
            "total",
            "createdAt",
            "razon",
            count,
        )


def parse_top_n(value: object) -> int:
    """Parse the ranking size, falling back to the default unless it is a positive integer."""
    top_n = parse_int(value, TOP_N, bits=32)
    return top_n if top_n > 0 else TOP_N


def run_report(
    spark: SparkSession,
    orders_path: str,
    alerts_path: str,
    output_path: str,
    top_n: int | str | None = TOP_N,
    folders: Sequence[ReportOutput] = REPORT_OUTPUTS,
) -> WrittenReport:
    """Read both histories, overwrite the outputs under ``output_path`` and print the tables.

    A missing history raises an error; an empty one yields a count of 0. Files are listed once, so
    all tables reflect the same snapshot even if more files arrive during the run. Existing outputs
    are replaced only after all writes succeed.
    """
    order_lines, alert_lines = (
        read_lines(spark, [path]) for path in (orders_path, alerts_path)
    )
    report = WrittenReport(spark, output_path, parse_top_n(top_n))
    with _cached_report_tables(order_lines, alert_lines, report.top_n) as tables:
        with replacing(spark, output_path) as staging:

            def write_output(output: ReportOutput) -> None:
                path = f"{staging.path}/{output.name}"
                sort_order = largest_first(*output.ranked_by)
                write_report_file(
                    tables[output.title], path, output.file_format, sort_order
                )

            map_concurrently(spark, write_output, folders)
        _print_table(SUMMARY_JSON.title, tables[SUMMARY_JSON.title])
        for output in RANKING_OUTPUTS:
            _print_table(
                output.title,
                tables[output.title].orderBy(*largest_first(*output.ranked_by)),
            )
    return report


def summarise_days(
    spark: SparkSession,
    orders_path: str,
    alerts_path: str,
    first_day: datetime.date,
    last_day: datetime.date,
) -> DataFrame:
    """Compute headline metrics for the date partitions from ``first_day`` to ``last_day``."""
    date_range = first_day, last_day
    orders = read_events_between(
        spark, ORDERS, orders_path, *date_range, ["total", "item_count"]
    )
    alerts = read_events_between(spark, ALERTS, alerts_path, *date_range, ["order_id"])
    return headline.compute_headline_metrics(orders, alerts)


@contextmanager
def _cached_report_tables(
    order_lines: DataFrame, alert_lines: DataFrame, top_n: int
) -> Iterator[dict[str, DataFrame]]:
    """Yield the four cached report tables keyed by title, and unpersist them on exit.

    JSON parsing dominates the cost, so each history is aggregated in one pass and only the
    aggregates are cached. Orders are aggregated per file bucket. Tracking each bucket's largest
    order limits the top-N scan to the few buckets that can contribute to it.
    """
    with ExitStack() as cleanup:

        def persist_with_cleanup(df: DataFrame) -> DataFrame:
            cleanup.callback(df.unpersist)
            return df.persist()

        alerts = parse_line_events(
            alert_lines, ALERTS, ["order_id", "user_id", "razones"]
        )
        orders = parse_line_events(
            order_lines, ORDERS, ["order_id", "total", "item_count"]
        )
        alert_counts = persist_with_cleanup(_count_alerts(alerts))
        bucket_stats = persist_with_cleanup(_aggregate_buckets(orders))
        # Materialize the caches now, or concurrent writes would race and reparse the same files.
        map_concurrently(
            orders.sparkSession, DataFrame.count, [bucket_stats, alert_counts]
        )
        by_order, by_user, by_reason = (
            alert_counts.where(col("by") == n) for n in range(3)
        )
        alert_metrics = by_order.selectExpr("count AS alert_rows", "ids AS alerted_ids")
        user_counts = by_user.selectExpr("id AS userId", "count AS alertCount")
        reason_counts = by_reason.select("razon", "count")
        ranking_columns = ["order_id", "user_id", "total", "created_at"]
        candidates = parse_line_events(
            order_lines.where(_is_top_n_candidate(bucket_stats, top_n)),
            ORDERS,
            ranking_columns,
        )
        tables = {
            SUMMARY_JSON: union_by_name(bucket_stats, alert_metrics).agg(
                *headline.figures()
            ),
            TOP_USERS: rankings.rank_users(user_counts, top_n),
            HIGHEST_TOTALS: rankings.rank_order_totals(candidates, top_n),
            REASON_FREQUENCY: reason_counts.orderBy(
                *largest_first(*rankings.REASON_RANKING)
            ),
        }
        yield {
            output.title: persist_with_cleanup(df.drop("position"))
            for output, df in tables.items()
        }


def _count_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts ``by`` order (0), user (1) and reason (2) in a single pass.

    Only the total of the per-order counts is needed, so they are rolled up into one row, with the
    number of distinct order ids in ``ids``.
    """
    grouping_id = col("by")
    null_placeholders = array_repeat(lit(None).cast("string"), 2)
    padded_reasons = concat(
        null_placeholders, coalesce(array_compact("razones"), array())
    )
    return (
        alerts.select(
            "order_id", "user_id", posexplode(padded_reasons).alias("by", "razon")
        )
        .withColumns(
            {
                "id": get(array("order_id", "user_id"), grouping_id),
                "by": least(grouping_id, lit(2)),
            }
        )
        .groupBy("by", "id", "razon")
        .count()
        .groupBy("by", when(grouping_id > 0, col("id")).alias("id"), "razon")
        .agg(F.sum("count").alias("count"), F.count("*").alias("ids"))
    )


def _file_bucket() -> Column:
    return pmod(xxhash64("file_path"), lit(NUM_FILE_BUCKETS))


def _aggregate_buckets(orders: DataFrame) -> DataFrame:
    """Aggregate order metrics per file bucket, with the top order's sort key in ``best``."""
    # Pack total and order id into one number, since hash aggregation cannot take a struct's max.
    cents = (col("total") * 100).cast("decimal(18,0)")
    sort_key = cents * expr("1e20BD") - coalesce("order_id", expr("-1e19BD"))
    return (
        orders.select(
            _file_bucket().alias("lot"),
            sort_key.alias("standing"),
            *headline.order_metric_columns(),
        )
        .groupBy("lot")
        .agg(
            F.max("standing").alias("best"),
            *headline.sum_metrics(*headline.ORDER_METRICS),
        )
    )


def _is_top_n_candidate(bucket_stats: DataFrame, top_n: int) -> Column:
    """Build a predicate for rows in the ``top_n`` buckets by maximum sort key, including ties."""
    max_key_by_bucket = dict(bucket_stats.select("lot", "best").dropna().collect())
    if len(max_key_by_bucket) <= top_n:
        return lit(True)
    threshold = sorted(max_key_by_bucket.values())[-top_n]
    return _file_bucket().isin(
        [
            bucket
            for bucket, max_key in max_key_by_bucket.items()
            if max_key >= threshold
        ]
    )


def _print_table(title: str, df: DataFrame) -> None:
    print(f"== {title} ==")
    df.show(PRINTED_ROWS, truncate=False)

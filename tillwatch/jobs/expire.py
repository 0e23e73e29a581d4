"""Apply a retention policy to the history without changing the headline metrics.

An order, its versions and its alerts share one tier. They stay *live* while any of them is recent.
After that, alerts and their orders are *archived* unchanged, and all other rows are *expired*:
only their daily counts and sums are retained.
"""

import datetime
import itertools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, date_sub, lit, when

from tillwatch.events import ALERTS, KINDS, ORDERS, EventKind
from tillwatch.operators.skew import salted_join
from tillwatch.operators.stacking import union_by_name
from tillwatch.plans.report import headline
from tillwatch.session import map_concurrently
from tillwatch.sources.tables import load_history
from tillwatch.storage import materialize, replacing, scratch_path

KEEP_DAYS = 30
# All tiers share this directory, so a single rename publishes them together.
RETAINED = "retained"

LIVE = "live"
ARCHIVED = "archived"
EXPIRED = "expired"


@dataclass(frozen=True)
class RetainedHistory:
    """Reader for the three tiers written by a retention run."""

    spark: SparkSession
    path: str

    def rows(self, tier: str, kind: EventKind) -> DataFrame:
        """Read the live or archived rows of one event kind."""
        return self.spark.read.schema(kind.table_schema).parquet(
            f"{self.path}/{tier}/{kind.name}s"
        )

    def day_sums(self) -> DataFrame:
        """Read the daily aggregates of the expired orders."""
        return self.spark.read.parquet(f"{self.path}/{EXPIRED}")

    def tallies(self, *tiers: str) -> DataFrame:
        """Return the headline metric inputs from the expired tier and the given tiers."""
        orders, alerts = (
            union_by_name(*(self.rows(tier, kind) for tier in tiers)) for kind in KINDS
        )
        return union_by_name(
            self.day_sums(),
            orders.select(*headline.order_metric_columns()),
            _ids(alerts),
        )

    def figures(self) -> DataFrame:
        """Compute the five headline metrics over the full history, including expired rows."""
        return _compute_summary_metrics(self.tallies(LIVE, ARCHIVED))

    def inventory(self) -> DataFrame:
        """Return counts and sums per kind, day and tier."""
        daily_totals = {(ORDERS, EXPIRED): self.day_sums()}
        for tier in (LIVE, ARCHIVED):
            alerts = self.rows(tier, ALERTS).withColumn(
                "item_count", lit(None).cast("int")
            )
            daily_totals[ORDERS, tier] = _aggregate_daily_totals(
                self.rows(tier, ORDERS)
            )
            daily_totals[ALERTS, tier] = _aggregate_daily_totals(alerts)
        labelled = (
            df.withColumns({"kind": lit(kind.name), "tier": lit(tier)})
            for (kind, tier), df in daily_totals.items()
        )
        counts = [col("order_rows").alias("row_count"), "total_rows", "item_rows"]
        sums = ["total_sum", "item_sum"]
        return union_by_name(*labelled).select(
            "kind", "folder_date", "tier", *counts, *sums
        )


def apply_retention(
    histories: Mapping[EventKind, DataFrame],
    output_path: str,
    keep_days: int = KEEP_DAYS,
    earlier: RetainedHistory | None = None,
) -> RetainedHistory:
    """Split both histories into tiers, using a ``keep_days`` window ending on their latest date.

    To continue from an ``earlier`` run, pass its live rows and any new ones as the histories; its
    archive and daily aggregates are carried over. The result overwrites ``output_path/retained``
    only if its headline metrics match the source's, so a run is safe to repeat or restart.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    spark = histories[ORDERS].sparkSession
    tier = col("tier")
    tiered = _with_tiers(histories, keep_days)
    source = union_by_name(
        histories[ORDERS].select(*headline.order_metric_columns()),
        _ids(histories[ALERTS]),
    )
    expired = _aggregate_daily_totals(tiered[ORDERS].where(tier == EXPIRED))
    if earlier:
        source = union_by_name(source, earlier.tallies(ARCHIVED))
        sums = headline.sum_metrics(*headline.ORDER_METRICS)
        expired = (
            union_by_name(expired, earlier.day_sums()).groupBy("folder_date").agg(*sums)
        )

    with replacing(spark, output_path) as staging:
        staged = RetainedHistory(spark, f"{staging.path}/{RETAINED}")

        def write_tier(tier_and_kind: tuple[str, EventKind]) -> None:
            tier_name, kind = tier_and_kind
            df = tiered[kind].where(tier == tier_name).select(*kind.table_columns)
            if earlier and tier_name == ARCHIVED:
                df = df.unionByName(earlier.rows(tier_name, kind))
            writer = df.hint("rebalance", "folder_date").write.partitionBy(
                "folder_date"
            )
            writer.parquet(f"{staged.path}/{tier_name}/{kind.name}s")

        map_concurrently(spark, write_tier, itertools.product((LIVE, ARCHIVED), KINDS))
        expired.write.parquet(f"{staged.path}/{EXPIRED}")
        metrics = _compute_summary_metrics(source), staged.figures()
        before, after = map_concurrently(spark, DataFrame.first, metrics)
        if before != after:
            raise RuntimeError(
                f"retention would change the figures from {before} to {after}"
            )
    return RetainedHistory(spark, f"{output_path}/{RETAINED}")


def _with_tiers(
    histories: Mapping[EventKind, DataFrame], keep_days: int
) -> dict[EventKind, DataFrame]:
    events = union_by_name(
        *(
            history.select(
                "order_id", "folder_date", lit(kind == ALERTS).alias("is_alert")
            )
            for kind, history in histories.items()
        )
    )
    latest_date = events.agg(F.max("folder_date")).first()[0] or datetime.date.max
    is_recent = col("folder_date") > date_sub(lit(latest_date), keep_days)
    order_tiers = materialize(
        events.where(col("order_id").isNotNull() & (is_recent | col("is_alert")))
        .groupBy("order_id")
        .agg(when(bool_or(is_recent), LIVE).otherwise(ARCHIVED).alias("tier"))
    )

    def with_tier(kind: EventKind) -> DataFrame:
        history = histories[kind].select(*kind.table_columns)
        old_rows = salted_join(history.where(~is_recent), order_tiers, ["order_id"])
        old_rows = materialize(
            old_rows.fillna({"tier": ARCHIVED if kind == ALERTS else EXPIRED})
        )
        return (
            history.where(is_recent).withColumn("tier", lit(LIVE)).unionByName(old_rows)
        )

    return dict(
        zip(
            KINDS,
            map_concurrently(order_tiers.sparkSession, with_tier, KINDS),
            strict=True,
        )
    )


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    metric_inputs = df.select("folder_date", *headline.order_metric_columns())
    return metric_inputs.groupBy("folder_date").agg(
        *headline.sum_metrics(*headline.ORDER_METRICS)
    )


def _ids(alerts: DataFrame) -> DataFrame:
    return alerts.select("order_id", lit(True).alias("is_alert"))


def _compute_summary_metrics(metric_inputs: DataFrame) -> DataFrame:
    """Compute the headline metrics. Counting distinct alerted ids requires all tiers' alerts."""
    alerts = headline.aggregate_alerts_by_order(metric_inputs.where("is_alert"))
    return union_by_name(metric_inputs.where("is_alert IS NULL"), alerts).agg(
        *headline.figures()
    )


def expire_old_history(
    spark: SparkSession, data_dir: str, keep_days: int = KEEP_DAYS
) -> DataFrame:
    """Keep recent events, archive old alerted orders, aggregate the rest; count each tier by day."""
    histories = {kind: load_history(spark, data_dir, kind) for kind in KINDS}
    return apply_retention(
        histories, scratch_path(spark, "retention"), keep_days
    ).inventory()

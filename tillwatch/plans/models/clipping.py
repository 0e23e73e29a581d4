"""Estimate the normal range of order totals per basket size using sigma clipping."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from tillwatch.functions.amounts import integer_divide
from tillwatch.functions.reasons import ITEM_LIMIT
from tillwatch.sources.tables import load_orders
from tillwatch.storage import materialize

CLIP_DEVIATIONS = 3

# Split cents into high and low limbs in this base before squaring, to avoid decimal overflow.
_LIMB_BASE = 10**9


@dataclass(frozen=True)
class _Moments:
    """The exact moments of one group's remaining totals, in cents."""

    rows: int
    total: int
    squares: int
    least: int
    greatest: int

    @classmethod
    def from_row(cls, row: Row) -> "_Moments":
        sum_squares = (
            int(row.high) * _LIMB_BASE + 2 * int(row.mixed)
        ) * _LIMB_BASE + int(row.low)
        return cls(row.rows, int(row.total), sum_squares, row.least, row.greatest)

    @property
    def scatter(self) -> int:
        """The population variance multiplied by the squared row count."""
        return self.rows * self.squares - self.total**2

    def kept_range(self, num_stddevs: int) -> tuple[int, int]:
        """Return bounds in cents at ``num_stddevs`` from the mean, clamped to the data range."""
        margin = math.isqrt(num_stddevs**2 * self.scatter)
        lower = -((margin - self.total) // self.rows)
        upper = (self.total + margin) // self.rows
        return max(lower, self.least), min(upper, self.greatest)


def clip_totals(orders: DataFrame, num_stddevs: int = CLIP_DEVIATIONS) -> DataFrame:
    """Per item count, drop totals beyond ``num_stddevs`` from the mean until convergence.

    The history is scanned once into a histogram. Each iteration collects one row per group and
    uses integer cents so that floating-point error cannot misclassify a total near a bound.
    """
    histogram = materialize(
        orders.where((col("total") > 0) & (col("item_count") >= 1))
        .groupBy(
            F.least("item_count", lit(ITEM_LIMIT)).alias("item_group"),
            (col("total") * 100).cast("bigint").alias("cents"),
        )
        .agg(count("*").alias("rows"))
    )
    aggs = _moment_aggregates()
    in_range = col("cents").between(col("range")[0], col("range")[1])
    converged: dict[int, tuple[_Moments, int]] = {}
    remaining, iteration = histogram, 0
    while True:
        bounds_by_group = {}
        for row in remaining.groupBy("item_group").agg(*aggs).collect():
            moments = _Moments.from_row(row)
            bounds = moments.kept_range(num_stddevs)
            if bounds == (moments.least, moments.greatest):
                converged[row.item_group] = moments, iteration
            else:
                bounds_by_group[row.item_group] = list(bounds)
        if not bounds_by_group:
            return _summarize_clipping(histogram, converged, num_stddevs)
        with_bounds = histogram.withColumn(
            "range", _lookup_by_group(bounds_by_group, "array<bigint>")
        )
        remaining = with_bounds.where(in_range)
        iteration += 1


def _moment_aggregates() -> list[Column]:
    cents = col("cents")
    high = integer_divide(cents, _LIMB_BASE)
    low = cents % _LIMB_BASE
    terms = {"total": cents, "high": high * high, "mixed": high * low, "low": low * low}
    weight = col("rows").cast("decimal(17,0)")
    return [
        F.sum("rows").alias("rows"),
        F.min(cents).alias("least"),
        F.max(cents).alias("greatest"),
        *(F.sum(term * weight).alias(name) for name, term in terms.items()),
    ]


def _lookup_by_group(values: dict[int, object], sql_type: str) -> Column:
    lookup_array = lit([values.get(group) for group in range(ITEM_LIMIT + 1)])
    return get(lookup_array.cast(f"array<{sql_type}>"), "item_group")


def _summarize_clipping(
    histogram: DataFrame, converged: dict[int, tuple[_Moments, int]], num_stddevs: int
) -> DataFrame:
    group_moments = {group: moments for group, (moments, _) in converged.items()}
    row_counts = {group: m.rows for group, m in group_moments.items()}
    means = {group: m.total / (100 * m.rows) for group, m in group_moments.items()}
    stddevs = {
        group: math.sqrt(m.scatter) / (100 * m.rows)
        for group, m in group_moments.items()
    }
    return (
        histogram.groupBy("item_group")
        .agg(F.sum("rows").alias("row_count"))
        .withColumns(
            {
                "kept_rows": _lookup_by_group(row_counts, "bigint"),
                "rounds": _lookup_by_group(
                    {group: rounds for group, (_, rounds) in converged.items()}, "int"
                ),
                "mean_total": _lookup_by_group(means, "double"),
                "deviation": _lookup_by_group(stddevs, "double"),
            }
        )
        .withColumn("upper_limit", col("mean_total") + num_stddevs * col("deviation"))
    )


def clipped_total_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper limit on normal totals per basket size, instead of one fixed limit."""
    return clip_totals(load_orders(spark, data_dir))

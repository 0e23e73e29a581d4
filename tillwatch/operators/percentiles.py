"""Exact percentiles, including for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number, when

from tillwatch.operators.sequences import Sequences, group_sum, running_sum
from tillwatch.operators.skew import aggregate_by_key


def rank_values(
    rows: DataFrame, by: Sequence[str], value: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with row counts and any ``extra_aggs``.

    ``rows`` is the value's count, ``rows_up_to`` the inclusive cumulative count, and ``group_rows``
    the group size.
    """
    counts = rows.groupBy(*by, value).agg(count("*").alias("rows"), *extra_aggs)
    return _rank(counts, by, value)


def percentile(value: str, percent: int) -> Column:
    """Aggregate ``rank_values`` output to the value at position ``ceil(n * percent / 100)``."""
    meets_rank = col("rows_up_to") * 100 >= col("group_rows") * percent
    return F.min(when(meets_rank, col(value)))


def count_rows_where(condition: Column) -> Column:
    """Aggregate ``rank_values`` output to the number of original rows matching ``condition``."""
    return F.sum(when(condition, col("rows")).otherwise(0))


def with_median(
    rows: DataFrame, by: Sequence[str], value: str, median: str
) -> DataFrame:
    """Add the group's lower ``median`` and ``group_rows``. Each group must fit in one task."""
    window = Window.partitionBy(*by).orderBy(value)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    upper_half = when(col("_place") * 2 >= col("group_rows"), col(value))
    rank_cols = {
        "_place": row_number().over(window),
        "group_rows": count("*").over(full_window),
    }
    return (
        rows.withColumns(rank_cols)
        .withColumn(median, F.min(upper_half).over(full_window))
        .drop("_place")
    )


def with_hot_median(
    rows: DataFrame, by: Sequence[str], value: str, median: str
) -> DataFrame:
    """Variant of ``with_median`` for hot, non-null keys. Evaluates ``rows`` several times.

    The medians are safe to broadcast because there are at most ``MAX_TASKS`` hot keys.
    """
    counts = aggregate_by_key(rows, [*by, value], count("*").alias("rows"))
    ranked = _rank(counts, by, value)
    medians = ranked.groupBy(*by, "group_rows").agg(percentile(value, 50).alias(median))
    return rows.join(broadcast(medians), list(by))


def _rank(counts: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    ordered = Sequences.of(counts, by, [value])
    return ordered.measure(
        rows_up_to=running_sum("rows"), group_rows=group_sum("rows")
    ).rows

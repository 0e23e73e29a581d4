"""Repartitioning that minimizes output files without sending each group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, pmod, row_number

from tillwatch.operators.skew import get_shuffle_partitions
from tillwatch.operators.stacking import union_by_name

# Number of buckets whose remainders are merged into one bucket in the next round.
FAN_IN = 64


def gather_full_chunks(
    df: DataFrame, by: Sequence[str], chunk_size: int, lot: str, fan_in: int = FAN_IN
) -> DataFrame:
    """Repartition so that, per group, all tasks but one hold a multiple of ``chunk_size`` rows.

    Each group is bucketed by the ``lot`` column, a hash that distinguishes rows. Each bucket keeps
    its full chunks, and only the remainder is reshuffled into fewer buckets. The final bucket
    therefore holds fewer than ``2 * fan_in`` chunks regardless of group size.
    """
    chunk_dfs, remainder_df = [], df
    num_buckets = get_shuffle_partitions(df.sparkSession)
    while num_buckets > 1:
        window = Window.partitionBy(*by, pmod(lot, lit(num_buckets))).orderBy(
            lot, *df.columns
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_remainder = (
            row_number().over(window) <= count("*").over(full_window) % chunk_size
        )
        flagged_df = remainder_df.withColumn("_left_over", is_remainder)
        chunk_dfs.append(flagged_df.where(~col("_left_over")))
        remainder_df = flagged_df.where("_left_over").drop("_left_over")
        num_buckets //= fan_in
    return union_by_name(*chunk_dfs, remainder_df.repartition(*by)).select(*df.columns)

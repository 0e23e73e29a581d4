"""Top-k selection, global or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number


def largest_first(*columns: str) -> list[Column]:
    """Build sort keys: the first column descending, nulls last; the rest ascending, nulls first."""
    return [asc(name) if i else desc(name) for i, name in enumerate(columns)]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows, prepending a 1-based ``position``. Tasks send only their top k."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so no task receives an entire group.
    This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1000).
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= k)

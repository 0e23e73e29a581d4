"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# A key is hot if it exceeds one task's share of the rows or half of ``ROWS_PER_TASK``, and has
# enough rows to be worth splitting. The session config overrides this minimum.
MIN_HOT_ROWS = 50_000
MIN_HOT_ROWS_SETTING = "spark.tillwatch.minHotRows"

# Bounds on the assumed task count, which also limits the number of hot keys.
MIN_TASKS = 8
MAX_TASKS = 10_000

# Target rows per task for shuffles sized by row count; the session config overrides it. Spark
# coalesces partitions by compressed size, which greatly underestimates the memory that rows need
# in a hash table or a sort.
ROWS_PER_TASK = 500_000
ROWS_PER_TASK_SETTING = "spark.tillwatch.taskRows"

SKETCH_MERGE_BUCKETS = 256

# Expected number of sampled rows for the smallest hot key.
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes and the number of tasks to spread the hottest key across.

    ``tasks`` is the ``estimate_task_count`` result for the entire input. These values affect only
    partitioning, never the results.
    """

    hashes: tuple[int, ...] = ()
    spread: int = 1
    tasks: int | None = None

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, key: Sequence[Column | str]) -> Column:
        """Return whether a row's key is hot."""
        return xxhash64(*key).isin(list(self.hashes))

    def route(
        self,
        df: DataFrame,
        key: Sequence[str],
        usual: Callable[[DataFrame], DataFrame],
        hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``hot`` to hot keys and the equivalent ``usual`` to the rest, then union them.

        Non-hot rows are pre-partitioned by the key, so aggregations and windows that include it
        share a single shuffle whose task count scales with the row count.
        """
        if not self:
            return usual(partition(df, key, self.tasks))
        is_hot = self.include(key)
        non_hot_df = partition(df.where(~is_hot), key, self.tasks)
        return usual(non_hot_df).unionByName(hot(df.where(is_hot)))


# For inputs that are already aggregated to a few rows per key.
NO_HOT_KEYS = HotKeys()


def find_hot_keys(
    df: DataFrame, key: Sequence[str], min_rows: int = MIN_HOT_ROWS
) -> HotKeys:
    """Detect hot keys in a single scan of the key columns, shuffling only a sample.

    Lowering ``min_rows`` detects less frequent keys at the cost of a larger sample.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(min_rows)))
    fraction = _SAMPLES_PER_HOT_KEY / max(min_rows, _SAMPLES_PER_HOT_KEY)
    counts = dict(
        df.select(*key)
        .sample(fraction=fraction, seed=0)
        .select(xxhash64(*key).alias("hash"))
        .rollup("hash")
        .count()
        .where(col("count") >= min_rows * fraction)
        .orderBy(desc("count"), "hash")
        .take(MAX_TASKS + 1)
    )
    sample_size = counts.pop(None, 0)
    tasks = estimate_task_count(spark, sample_size / fraction)
    # A non-hot key adds to its task's share of the other keys, so limit it to half a task.
    assumed_tasks = max(get_shuffle_partitions(spark), 2 * (tasks or 1), MIN_TASKS)
    hot_threshold = sample_size / min(assumed_tasks, MAX_TASKS)
    hashes = tuple(
        key_hash for key_hash, count in counts.items() if count > hot_threshold
    )
    spread = math.ceil(4 * max(counts.values()) / hot_threshold) if hashes else 1
    return HotKeys(hashes, spread, tasks)


def estimate_task_count(spark: SparkSession, row_count: float) -> int | None:
    """Return the task count needed to bound rows per task, or None if one task is enough."""
    tasks = math.ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    )
    return max(tasks, spark.sparkContext.defaultParallelism) if tasks > 1 else None


def partition(df: DataFrame, key: Sequence[str], tasks: int | None) -> DataFrame:
    """Repartition by key into exactly ``tasks`` partitions, or let Spark choose if None."""
    return df.repartition(tasks, *key) if tasks else df.repartition(*key)


def aggregate_by_key(df: DataFrame, key: Sequence[str], *aggs: Column) -> DataFrame:
    """Compute ``aggs`` per key in tasks of bounded size. Evaluates ``df`` up to three times.

    Hot keys are partially aggregated before the shuffle, so no task receives all their rows.
    """

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*key).agg(*aggs)

    return find_hot_keys(df, key).route(df, key, usual=aggregate, hot=aggregate)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join to a lookup table with at most a few rows per key, salting the hot keys of ``df``.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Detecting hot keys evaluates ``df`` an
    extra time, so pass ``hot`` if they are known or cheaper to detect upstream. Set ``tasks`` to
    stop Spark from coalescing a shuffle join below that many partitions.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return left.join(partition(right, on, tasks) if tasks else right, on, how)

    if hot is None:
        hot = find_hot_keys(df, key)
    if not hot:
        return join(df, lookup_df, list(key))
    # Equal numbers of different types hash differently, so cast to the left side's key types.
    lookup_key = [
        col(name).try_cast(df.schema[name].dataType.simpleString()) for name in key
    ]
    all_salts = sequence(
        lit(0), when(hot.include(lookup_key), hot.spread - 1).otherwise(0)
    )
    # Salting by input partition id spreads even exact duplicates and is stable across task retries.
    salt = when(hot.include(key), spark_partition_id() % hot.spread).otherwise(0)
    replicated_df = lookup_df.withColumn("_salt", explode(all_salts))
    return join(df.withColumn("_salt", salt), replicated_df, [*key, "_salt"]).drop(
        "_salt"
    )


def sketch_merge_bucket() -> Column:
    """Return an extra grouping column so that no task merges the sketches of all partitions."""
    return spark_partition_id() % SKETCH_MERGE_BUCKETS


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring AQE's initial count if set."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))

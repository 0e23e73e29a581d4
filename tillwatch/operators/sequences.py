"""Window functions over groups of any size.

A standard window sends each group to one task, so a hot key or a global ranking runs on a single
core. ``Sequences`` range-partitions such groups into consecutive slices, evaluates the window
within each slice, and combines the result with partial aggregates from the group's other slices.
All other groups use a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillwatch.functions.amounts import zero_if_null
from tillwatch.operators.skew import (
    HotKeys,
    find_hot_keys,
    partition,
    get_shuffle_partitions,
)
from tillwatch.storage import materialize

_SLICE_COL = "_slice"

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed by merging per-slice partial aggregates."""

    value: Column
    frame: tuple[int, int]
    # Aggregate function applied both to the values in a frame and to the per-slice partials.
    fold: Callable[[Column], Column]
    # Computes a slice's partial aggregate from the value and sort key of its rows.
    summarise: Callable[[Column, Column], Column]
    # Merges the within-slice result with the cross-slice result, which may be null.
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(self, value: Column, by: Sequence[str], order: Sequence[str]) -> Column:
        sort_keys = [desc(name) if self.backwards else asc(name) for name in order]
        window = Window.partitionBy(*by).orderBy(*sort_keys).rowsBetween(*self.frame)
        return self.fold(value).over(window)

    def over_slices(self, partial: Column, by: Sequence[str]) -> Column:
        """Return a slice's carry-in. Running frames exclude the slice, as it is counted locally."""
        frame = _PRECEDING_FRAME if self.frame == _RUNNING_FRAME else self.frame
        return replace(self, frame=frame).over(partial, by, [_SLICE_COL])


def running_sum(value: Column | str) -> WindowAggregate:
    """Return the cumulative sum including the current row, treating nulls as 0."""
    return WindowAggregate(
        zero_if_null(value),
        _RUNNING_FRAME,
        F.sum,
        _sum,
        lambda local, carry: local + zero_if_null(carry),
    )


def row_number() -> WindowAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column | str) -> WindowAggregate:
    """Return the sum over the whole group, treating nulls as 0."""
    return WindowAggregate(
        zero_if_null(value),
        _UNBOUNDED_FRAME,
        F.sum,
        _sum,
        lambda local, total: coalesce(total, local),
    )


def previous_non_null(value: Column) -> WindowAggregate:
    """Return the nearest non-null value before the current row."""
    return WindowAggregate(
        value, _PRECEDING_FRAME, _last_non_null, _latest_non_null, coalesce
    )


def next_non_null(value: Column) -> WindowAggregate:
    """Return the nearest non-null value after the current row."""
    return WindowAggregate(
        value,
        _PRECEDING_FRAME,
        _last_non_null,
        _earliest_non_null,
        coalesce,
        backwards=True,
    )


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``by`` and sorted by ``order``, ascending with nulls first.

    >>> Sequences.of(orders, ["user_id"], ["created"]).measure(spent=running_sum("total")).rows
    """

    by: Sequence[str]
    order: Sequence[str]
    _all: DataFrame
    _sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> "Sequences":
        """Range-partition hot groups. Pass ``hot`` to avoid materializing ``df`` to detect them."""
        if not by:
            sliced_df = _range_partition(df, order)
            return cls(by, order, sliced_df, sliced_df)
        if hot is None:
            df = materialize(df)
            hot = find_hot_keys(df, by)
        if not hot:
            return cls(
                by, order, partition(df, by, hot.tasks) if hot.tasks else df, None
            )
        sliced_df = _range_partition(
            df.where(hot.include(by)), [*by, *order], hot.tasks
        )
        # Each non-hot group is a single slice. Assign slices round-robin, because hash
        # partitioning would put several large ones in the same task.
        non_hot_df = df.where(~hot.include(by)).withColumn(_SLICE_COL, F.hash(*by))
        tasks = max(get_shuffle_partitions(df.sparkSession), hot.tasks or 1)
        partitioned_df = non_hot_df.unionByName(sliced_df).repartitionById(
            tasks, _SLICE_COL
        )
        return cls(by, order, partitioned_df, sliced_df)

    @property
    def rows(self) -> DataFrame:
        return self._all.drop(_SLICE_COL)

    def where(self, condition: Column) -> "Sequences":
        """Filter the rows seen by subsequent window aggregates, without an extra shuffle."""
        sliced_df = None if self._sliced is None else self._sliced.where(condition)
        return replace(self, _all=self._all.where(condition), _sliced=sliced_df)

    def measure(self, **aggs: WindowAggregate) -> "Sequences":
        """Add one column per window aggregate."""
        if self._sliced is None:
            return replace(
                self, _all=self._all.withColumns(self._windows(aggs, self.by))
            )
        carry_df = self._carries(aggs)
        return replace(
            self,
            _all=self._measure_slices(self._all, aggs, carry_df),
            _sliced=self._measure_slices(self._sliced, aggs, carry_df),
        )

    def _windows(
        self, aggs: dict[str, WindowAggregate], by: Sequence[str]
    ) -> dict[str, Column]:
        return {name: agg.over(agg.value, by, self.order) for name, agg in aggs.items()}

    def _carries(self, aggs: dict[str, WindowAggregate]) -> DataFrame:
        """Compute each slice's carry-in values: at most one row per partition and hot group."""
        sort_key = struct(*self.order)
        partials = self._sliced.groupBy(*self.by, _SLICE_COL).agg(
            *(
                agg.summarise(agg.value, sort_key).alias(name)
                for name, agg in aggs.items()
            )
        )
        carry_cols = [
            agg.over_slices(col(name), self.by).alias(name)
            for name, agg in aggs.items()
        ]
        return partials.select(
            struct(*self.by, _SLICE_COL, *carry_cols).alias("_carry")
        )

    def _measure_slices(
        self, df: DataFrame, aggs: dict[str, WindowAggregate], carry_df: DataFrame
    ) -> DataFrame:
        slice_key = [*self.by, _SLICE_COL]
        carry = col("_carry")
        join_condition = [col(name).eqNullSafe(carry[name]) for name in slice_key]
        merged_cols = {
            name: agg.combine(col(name), carry[name]) for name, agg in aggs.items()
        }
        return (
            df.withColumns(self._windows(aggs, slice_key))
            .join(broadcast(carry_df), join_condition, "left")
            .withColumns(merged_cols)
            .drop("_carry")
        )


def _range_partition(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    partitioned_df = (
        df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)
    )
    # Range bounds are sampled, so materialize the slices to keep them stable across reads.
    return materialize(partitioned_df.withColumn(_SLICE_COL, spark_partition_id()))


def _sum(value: Column, _sort_key: Column) -> Column:
    return F.sum(value)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _latest_non_null(value: Column, sort_key: Column) -> Column:
    return max_by(value, when(value.isNotNull(), sort_key))


def _earliest_non_null(value: Column, sort_key: Column) -> Column:
    return min_by(value, when(value.isNotNull(), sort_key))

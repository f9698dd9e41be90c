"""Row numbering and window functions that avoid sending an entire group to a single task.

Rows are range-partitioned by sort order into *slices*. Each slice is computed independently, then
adjusted with values carried over from the other slices, using one summary row per slice.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tallyard.operators.skew import find_hot_keys, is_hot, is_small, estimate_task_count
from tallyard.session import get_shuffle_partitions
from tallyard.sources.scratch import checkpoint

GROUP, SLICE, PLACE = "_group", "_slice", "_place"

Scan = Callable[..., DataFrame]


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function that can be computed slice by slice."""

    value: Column | str

    @abstractmethod
    def within(self, rows: WindowSpec) -> Column:
        """Compute the measure within the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate needed to adjust other slices."""

    @abstractmethod
    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the other slices' summaries."""

    def combine(self, local_value: Column, carried_value: Column) -> Column:
        return F.coalesce(local_value, carried_value)


class RunningTotal(WindowMeasure):
    """The cumulative sum of ``value``, including the current row. ``value`` must be non-null."""

    def within(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local_value: Column, carried_value: Column) -> Column:
        return local_value + F.coalesce(carried_value, F.lit(0))


class LastNonNull(WindowMeasure):
    """The last non-null ``value`` up to and including the current row."""

    def within(self, rows: WindowSpec) -> Column:
        return F.last(self.value, True).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(F.isnotnull(self.value), sort_key))

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.last(summary_col, True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )


class Lag(WindowMeasure):
    """The previous row's ``value``, or null for the first row. ``value`` must be non-null."""

    def within(self, rows: WindowSpec) -> Column:
        return F.lag(self.value).over(rows)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.lag(summary_col).over(slice_window)


class Lead(WindowMeasure):
    """The next row's ``value``, or null for the last row. ``value`` must be non-null."""

    def within(self, rows: WindowSpec) -> Column:
        return F.lead(self.value).over(rows)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.lead(summary_col).over(slice_window)


def with_window_measures(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window ``measures`` per group, supporting high-cardinality and skewed group keys.

    Regular groups use a standard window; hot groups are sliced. ``order_by`` is ascending and must
    have no ties. ``rows`` may be read more than once, so checkpoint it if it is costly to compute.
    """
    return apply_window_passes(
        rows, by, lambda df, window_fn: window_fn(df, by, order_by, **measures)
    )


def apply_window_passes(
    rows: DataFrame,
    by: Sequence[str],
    apply_passes: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply several passes of :func:`with_window_measures` over the same groups.

    ``apply_passes(rows, window_fn)`` is called separately for regular and hot groups, where
    ``window_fn`` takes the same arguments as :func:`with_window_measures`. Regular groups are
    shuffled only once across all passes.
    """
    hot_keys = find_hot_keys(rows, by)
    if not hot_keys:
        return apply_passes(rows, _apply_window)
    is_hot_key = is_hot(by, hot_keys)
    regular_df = apply_passes(rows.filter(~is_hot_key), _apply_window)
    return regular_df.unionByName(
        apply_passes(rows.filter(is_hot_key), running_in_slices)
    )


def running_in_slices(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window ``measures`` over all rows, or within a bounded number of groups of any size."""
    sliced_df = checkpoint(
        rows.repartitionByRange(*by, *order_by).withColumns(
            {GROUP: F.struct(*by) if by else F.lit(0), SLICE: F.spark_partition_id()}
        )
    )
    sort_key = F.struct(*order_by)
    summaries_df = sliced_df.groupBy(GROUP, SLICE).agg(
        *[measure.summary(sort_key).alias(name) for name, measure in measures.items()]
    )
    slice_window = Window.partitionBy(GROUP).orderBy(SLICE)
    carry = F.struct(
        *[m.carry(name, slice_window).alias(name) for name, m in measures.items()]
    )
    # Slices are contiguous, so the broadcast has at most (slices + groups) rows.
    carry_df = F.broadcast(summaries_df.select(GROUP, SLICE, carry.alias("_carry")))
    partitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(rows.sparkSession), SLICE
    )
    adjusted_cols = {
        n: m.combine(F.col(n), F.col("_carry")[n]) for n, m in measures.items()
    }
    return (
        _apply_window(partitioned_df, [SLICE, *by], order_by, **measures)
        .join(carry_df, [GROUP, SLICE])
        .withColumns(adjusted_cols)
        .drop(GROUP, SLICE, "_carry")
    )


def _apply_window(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


class IdentityResult(NamedTuple):
    """Rows with their assigned identity keys, and the row count of each group."""

    rows: DataFrame
    counts: Counter


def assign_identity(
    rows: DataFrame,
    order_by: Sequence[str],
    *,
    within: str | None = None,
    name: str = "row_key",
    seed: int = 1,
    step: int = 1,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
    store_unsorted: Callable[[DataFrame], DataFrame] | None = None,
    max_slices: float = inf,
) -> IdentityResult:
    """Assign the identity keys ``seed, seed + step, ...`` in sort order, with a single shuffle.

    Numbering restarts for each value of ``within``, a low-cardinality column such as a table name.
    ``store`` materializes the sorted rows so that their keys are stable. It may apply row-level
    transformations, provided it preserves every row and passes unknown columns through. The sorted
    rows have at most ``max_slices`` partitions.

    Pass ``store_unsorted`` if the output does not need to be sorted. When each group covers a
    contiguous range of a single integer ``order_by`` column, the keys are derived from that column
    without shuffling the rows, and ``store_unsorted`` is called instead of ``store``.
    """
    if (
        store_unsorted
        and within
        and (ranges := _find_contiguous_ranges(rows, order_by, within))
    ):
        range_start = F.coalesce(
            *[F.when(F.col(within).eqNullSafe(r[within]), r.first) for r in ranges]
        )
        identity_key = seed + (F.col(order_by[0]) - range_start) * step
        group_sizes = Counter({r[within]: r.n for r in ranges})
        return IdentityResult(
            store_unsorted(rows).withColumn(name, identity_key), group_sizes
        )

    group_cols = [within] if within else []
    shuffle_partitions = get_shuffle_partitions(rows.sparkSession)
    num_slices = min(
        max(shuffle_partitions, estimate_task_count(rows) or 0), max_slices
    )
    partition_args = [] if num_slices == shuffle_partitions else [num_slices]
    stored_df = store(
        rows.repartitionByRange(*partition_args, *group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {SLICE: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}
        )
    )
    # One row per (slice, group). The generated IDs are consecutive within a slice.
    runs_df = stored_df.groupBy(SLICE, *group_cols).agg(
        F.min(PLACE).alias("first"), F.count("*").alias("n")
    )

    counts = Counter()
    slice_offsets = {}
    group_start = F.lit(0)
    position = 0
    for run in sorted(runs_df.collect(), key=lambda run: run.first):
        group_key = run[within] if within else None
        if within and group_key not in counts:
            group_start = F.when(
                F.col(within).eqNullSafe(group_key), position
            ).otherwise(group_start)
        slice_offsets.setdefault(run[SLICE], position - run.first)
        counts[group_key] += run.n
        position += run.n

    offset_literals = (
        f"{slice_offsets.get(index, 0)}L"
        for index in range(max(slice_offsets, default=0) + 1)
    )
    row_index = (
        F.col(PLACE)
        + F.expr(f"array({', '.join(offset_literals)})[{SLICE}]")
        - group_start
    )
    return IdentityResult(
        stored_df.withColumn(name, seed + row_index * step).drop(SLICE, PLACE), counts
    )


def _find_contiguous_ranges(
    rows: DataFrame, order_by: Sequence[str], within: str
) -> list[Row]:
    """Return ``first, last, n`` per group if the ranges have no gaps, duplicates or overlaps.

    Return an empty list otherwise, or if sorting the input is cheaper than checking it.
    """
    if is_small(rows) or [dtype for _, dtype in rows.select(*order_by).dtypes] != [
        "bigint"
    ]:
        return []
    sort_key = F.col(order_by[0])
    # A bitmap gives an exact distinct count while shuffling only one row per 64 values.
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), sort_key.bitwiseAND(63).cast("int")
    )
    words_df = rows.groupBy(within, F.shiftright(sort_key, 6)).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.count("*").alias("n"),
        F.bit_count(F.bit_or(bit)).eqNullSafe(F.count("*")).alias("unique"),
    )
    ranges = words_df.groupBy(within).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
        F.bool_and("unique").alias("unique"),
    )
    ranges = ranges.collect()
    if not all(r.unique and r.last - r.first + 1 == r.n for r in ranges):
        return []
    ranges.sort(key=lambda r: r.first)
    return ranges if all(a.last < b.first for a, b in pairwise(ranges)) else []

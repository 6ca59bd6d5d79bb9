"""Skew-resistant window functions for groups of any size.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and a single pool, token or bot can
account for a third of a table. :class:`OrderedRows` instead range-partitions the rows into slices
of similar size, regardless of key boundaries, and evaluates the window within each slice. Only keys
that span a slice boundary need data from other slices. That amounts to at most two summary rows per
slice, so the summaries are combined separately and joined back with a broadcast.

Prefer standard windows when the group size is bounded, for example by hours or by a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from chainloom.functions import exact
from chainloom.sources.scratch import materialize

_SLICE = "_slice"
_FIRST = "_is_first"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def up_to_row(window: WindowSpec) -> WindowSpec:
    """Return ``window`` framed from the group's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_row(window: WindowSpec) -> WindowSpec:
    """Return ``window`` framed over all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` framed over the entire group."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluate the function locally within one slice."""
    summary: Callable[[Column], Column]
    """Compute a slice's partial aggregate, given each row's sort key."""
    across: Callable[[str, WindowSpec], Column]
    """Compute the value a slice receives from the named summary column across its key's slices."""
    merge: Callable[[str, str], Column]
    """Compute the final result, given the names of the slice-local and received columns."""


def _null_safe_add(own: str, received: str) -> Column:
    return expr(f"coalesce({own}, 0) + coalesce({received}, 0)")


def _running_aggregate(
    agg_func: Callable, merge_func: Callable, value: Column | str, frame: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: agg_func(value).over(frame(window)),
        summary=lambda sort_key: agg_func(value),
        across=lambda summary, window: agg_func(summary).over(before_row(window)),
        merge=merge_func,
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum through the current row, or 0 if all those values are null."""
    return _running_aggregate(F.sum, _null_safe_add, value, up_to_row)


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative maximum, including the current row."""
    return _running_aggregate(F.max, greatest, value, up_to_row)


def preceding_max(value: Column | str) -> SlicedWindowFunction:
    """Return the cumulative maximum, excluding the current row."""
    return _running_aggregate(F.max, greatest, value, before_row)


def running_wide_sum(wide_col: str) -> SlicedWindowFunction:
    """Return the normalized cumulative sum of wide integers, including the current row."""
    return SlicedWindowFunction(
        within=lambda window: exact.wide_sum(wide_col, up_to_row(window)),
        summary=lambda sort_key: exact.wide_sum(wide_col),
        across=lambda summary, window: exact.wide_sum(summary, before_row(window)),
        merge=exact.add,
    )


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the entire group."""
    return _group_aggregate(F.sum, value)


def group_max(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum over the entire group."""
    return _group_aggregate(F.max, value)


def _group_aggregate(agg_func: Callable, value: Column | str) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: agg_func(value).over(unbounded_frame(window)),
        summary=lambda sort_key: agg_func(value),
        across=lambda summary, window: agg_func(summary).over(unbounded_frame(window)),
        merge=lambda own, received: coalesce(received, own),
    )


def latest(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    return _last_non_null(value, up_to_row)


def previous_non_null(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value before the current row."""
    return _last_non_null(value, before_row)


def _last_non_null(value: Column | str, frame: Callable) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(frame(window)),
        summary=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            before_row(window)
        ),
        merge=coalesce,
    )


def lead_value(value_col: str) -> SlicedWindowFunction:
    """Return the next row's value, or null for the last row of a group."""
    # Wrap the value in a struct to distinguish a null in the next row from the end of the slice.
    wrapped = struct(col(value_col).alias("value"))
    return SlicedWindowFunction(
        within=lambda window: lead(wrapped).over(window),
        summary=lambda sort_key: min_by(wrapped, sort_key),
        across=lambda summary, window: lead(summary).over(window),
        merge=lambda own, received: coalesce(own, received)["value"],
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by ``keys``, sorted ascending by ``order`` and split into balanced slices."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: Sequence[Row]
    """For each slice boundary, the hashes of the next row's first 0, 1, 2, ... sort columns."""

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Range-partition ``df`` into sorted slices.

        ``order_by`` should be unique per key, because tied rows are never split across slices.

        Range boundaries come from sampling. Materializing the rows fixes them, so that downstream
        readers and retried tasks all see the same slice assignment.
        """
        sort_cols = [*keys, *order_by]
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        is_first = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        sliced = materialize(
            sorted_df.withColumns({_SLICE: spark_partition_id(), _FIRST: is_first})
        )
        boundaries = []
        if len(sliced.inputFiles()) > 1:
            prefix_hashes = [
                _hash(sort_cols[:length]) for length in range(len(sort_cols))
            ]
            boundaries = (
                sliced.filter(f"{_FIRST} AND {_SLICE} > 0")
                .select(*prefix_hashes, _SLICE)
                .collect()
            )
        if boundaries:
            # Use one task per slice. Hash partitioning could colocate several slices of a hot key.
            sliced = sliced.repartitionById(
                max(row[_SLICE] for row in boundaries) + 1, col(_SLICE)
            )
        return cls(sliced.drop(_FIRST), tuple(keys), tuple(order_by), boundaries)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal slice ID."""
        return self.sliced.drop(_SLICE)

    def with_columns(self, **columns: Column) -> OrderedRows:
        """Add row-level columns that later measures can reference."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def by_leading_order(self) -> OrderedRows:
        """Move the first order column into the grouping key, without repartitioning."""
        return replace(self, keys=(*self.keys, self.order[0]), order=self.order[1:])

    def measure(self, **measures: SlicedWindowFunction) -> OrderedRows:
        """Add one column per measure, each evaluated across all slices of the row's group."""
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        local_cols = {
            f"_own_{name}": measure.within(slice_window)
            for name, measure in measures.items()
        }
        df = self._with_received(self.sliced.withColumns(local_cols), measures)
        merged_cols = {
            name: measure.merge(f"_own_{name}", f"_received_{name}")
            for name, measure in measures.items()
        }
        temp_cols = [*local_cols, *(f"_received_{name}" for name in measures)]
        return replace(self, sliced=df.withColumns(merged_cols).drop(*temp_cols))

    def _with_received(
        self, df: DataFrame, measures: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Add each measure's cross-slice value for the row's key and slice, or a typed null."""
        if not self.cuts:
            return df.withColumns(
                {
                    f"_received_{name}": expr(f"IF(false, _own_{name}, NULL)")
                    for name in measures
                }
            )
        sort_key = struct(*self.order)
        boundary_key_hashes = sorted({row[len(self.keys)] for row in self.cuts})
        summaries = (
            self.sliced.withColumn("_key", _hash(self.keys))
            .filter(f"_key IN ({', '.join(map(str, boundary_key_hashes))})")
            .groupBy("_key", *self.keys, _SLICE)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        summary_window = Window.partitionBy("_key", *self.keys).orderBy(_SLICE)
        join_key = struct(*self.keys, _SLICE).alias("_part")
        received = [
            measure.across(name, summary_window).alias(f"_received_{name}")
            for name, measure in measures.items()
        ]
        # Materialize this small result so that its plan isn't duplicated in every later measure.
        lookup = broadcast(materialize(summaries.select(join_key, *received)))
        return df.select("*", join_key).join(lookup, "_part", "left").drop("_part")


def _hash(columns: Sequence[str]) -> Column:
    return xxhash64(lit(0), *columns)

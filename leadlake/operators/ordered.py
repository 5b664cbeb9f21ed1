"""Window functions over groups that may be too large for one task.

A plain window sorts each group in a single task, so one bot or placeholder address can stall a
job. Here the rows are range-partitioned by key *and* sort order, which splits a large group into
normally sized slices. The window runs inside each slice, and results for a group that spans
multiple slices are corrected using one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadlake.sources.scratch import stage

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"

# monotonically_increasing_id numbers the rows of a partition from zero in its lowest 33 bits.
_IDS_PER_PARTITION = 1 << 33


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function split into summary, window and combine steps so that it can run per slice."""

    value: Column
    summary: Column
    """Aggregates the rows of one slice into the partial result that the other slices need."""
    window: Callable[[Column, WindowSpec, Column], Column]
    """Applies the function to rows or to slice summaries, given a partitioning and a sort order."""
    combine: Callable[[Column, Column], Column]
    """Merges the within-slice result with the cross-slice result."""


def _preceding_rows_window(window: WindowSpec, order_by: Column) -> WindowSpec:
    return window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)


def _full_group_window(window: WindowSpec, order_by: Column) -> WindowSpec:
    return window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _prefer_cross_slice(within: Column, across: Column) -> Column:
    return F.coalesce(across, within)


def exclusive_running_sum(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the group's preceding rows, returning 0 for the first row."""
    return SlicedWindowFunction(
        value,
        F.sum(value),
        lambda values, window, order_by: F.sum(values).over(
            _preceding_rows_window(window, order_by)
        ),
        lambda within, across: F.coalesce(within, F.lit(0))
        + F.coalesce(across, F.lit(0)),
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the whole group."""
    return SlicedWindowFunction(
        value,
        F.sum(value),
        lambda values, window, order_by: F.sum(values).over(
            _full_group_window(window, order_by)
        ),
        _prefer_cross_slice,
    )


def group_first(value: Column) -> SlicedWindowFunction:
    """Return the group's first non-null value."""
    return SlicedWindowFunction(
        value,
        F.min_by(value, F.when(value.isNotNull(), F.col(POSITION_COLUMN))),
        lambda values, window, order_by: F.first(values, True).over(
            _full_group_window(window, order_by)
        ),
        _prefer_cross_slice,
    )


def previous_non_null(value: Column) -> SlicedWindowFunction:
    """Return the nearest preceding non-null value."""
    return SlicedWindowFunction(
        value,
        F.max_by(value, F.when(value.isNotNull(), F.col(POSITION_COLUMN))),
        lambda values, window, order_by: F.last(values, True).over(
            _preceding_rows_window(window, order_by)
        ),
        F.coalesce,
    )


def next_non_null(value: Column) -> SlicedWindowFunction:
    """Return the nearest following non-null value."""
    return SlicedWindowFunction(
        value,
        F.min_by(value, F.when(value.isNotNull(), F.col(POSITION_COLUMN))),
        lambda values, window, order_by: F.last(values, True).over(
            _preceding_rows_window(window, order_by.desc())
        ),
        F.coalesce,
    )


class OrderedGroups:
    """Rows sorted within their groups and staged in evenly sized slices.

    ``rows`` has the input's columns, ``SLICE_COLUMN``, and a ``POSITION_COLUMN`` that increases with
    the sort order. ``order_by`` should be unique within a group. Null keys form a regular group.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ):
        self._keys = list(keys)
        sliced = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        index_columns = {
            SLICE_COLUMN: F.spark_partition_id(),
            POSITION_COLUMN: F.monotonically_increasing_id(),
        }
        self.rows = stage(sliced.withColumns(index_columns))
        self._slices = max(len(self.rows.inputFiles()), 1)

    def scan(
        self, df: DataFrame | None = None, /, **functions: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function, named after its keyword.

        ``df`` may be any DataFrame derived from ``self.rows`` that retains the key, slice and
        position columns, such as the filtered result of an earlier scan. Its slices are reused.
        """
        df = self.rows if df is None else df
        slice_window = Window.partitionBy(SLICE_COLUMN, *self._keys)
        # Hash partitioning would put several slices of a large group in one task, and none in others.
        partitioned = df.repartitionById(self._slices, SLICE_COLUMN)
        within = partitioned.withColumns(
            {
                f"_within_{name}": func.window(
                    func.value, slice_window, F.col(POSITION_COLUMN)
                )
                for name, func in functions.items()
            }
        )
        join_condition = self._same("_across_", SLICE_COLUMN, *self._keys)
        joined = within.join(
            F.broadcast(self._across(df, functions)), join_condition, "left"
        )
        return joined.select(
            *df.columns,
            *(
                func.combine(F.col(f"_within_{name}"), F.col(f"_across_{name}")).alias(
                    name
                )
                for name, func in functions.items()
            ),
        )

    def _across(
        self, df: DataFrame, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute the cross-slice results per slice and group: at most two rows per slice.

        A group can span multiple slices only if it contains the first row of some slice.
        """
        boundary_keys = self.rows.filter(
            F.col(POSITION_COLUMN) % _IDS_PER_PARTITION == 0
        ).select(*self._keys)
        boundary_keys = boundary_keys.toDF(*(f"_opener_{key}" for key in self._keys))
        summaries = (
            df.join(
                F.broadcast(boundary_keys),
                self._same("_opener_", *self._keys),
                "left_semi",
            )
            .groupBy(SLICE_COLUMN, *self._keys)
            .agg(*(func.summary.alias(name) for name, func in functions.items()))
        )
        group_window = Window.partitionBy(*self._keys)
        across = summaries.withColumns(
            {
                name: func.window(F.col(name), group_window, F.col(SLICE_COLUMN))
                for name, func in functions.items()
            }
        )
        return across.toDF(*(f"_across_{name}" for name in across.columns))

    @staticmethod
    def _same(prefix: str, *names: str) -> Column:
        return F.expr(" AND ".join(f"`{name}` <=> `{prefix}{name}`" for name in names))

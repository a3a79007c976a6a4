"""Window functions that can be computed block by block. Pass them to ``Timeline.scan``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from airside.functions.columns import ColumnOrName, as_column, null_as_zero


@dataclass(frozen=True)
class SplitWindowFunction:
    """A window function decomposed into the four parts needed to split a key into blocks.

    Attributes:
        within: Computes the partial result within a block, given the window over its rows.
        summary: Aggregates an entire block, given the rows' sort key.
        across: Computes a block's carry-over value from its key's block summaries, given the window over them.
        combine: Merges the results of ``within`` and ``across``, either of which may be null.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_null_safe(within: Column, across: Column) -> Column:
    return null_as_zero(within) + null_as_zero(across)


def _build_offset_function(
    value: ColumnOrName, offset_func: Callable, boundary_agg: Callable
) -> SplitWindowFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from having no adjacent row in the block.
    wrapped = F.struct(as_column(value).alias("value"))
    return SplitWindowFunction(
        within=lambda row_window: offset_func(wrapped).over(row_window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, block_window: offset_func(summary).over(block_window),
        combine=lambda within, across: F.coalesce(within, across)["value"],
    )


def _build_last_non_null(
    value: ColumnOrName, frame: Callable[[WindowSpec], WindowSpec]
) -> SplitWindowFunction:
    return SplitWindowFunction(
        within=lambda row_window: F.last(value, ignorenulls=True).over(
            frame(row_window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        across=lambda summary, block_window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(block_window)
        ),
        combine=F.coalesce,
    )


def previous(value: ColumnOrName) -> SplitWindowFunction:
    """Return the value from the key's previous row (lag), or null on its first row."""
    return _build_offset_function(value, F.lag, F.max_by)


def following(value: ColumnOrName) -> SplitWindowFunction:
    """Return the value from the key's next row (lead), or null on its last row."""
    return _build_offset_function(value, F.lead, F.min_by)


def latest(value: ColumnOrName) -> SplitWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return _build_last_non_null(value, _cumulative_frame)


def latest_before(value: ColumnOrName) -> SplitWindowFunction:
    """Return the last non-null value before the current row."""
    return _build_last_non_null(value, _preceding_frame)


def maximum_before(value: ColumnOrName) -> SplitWindowFunction:
    """Return the maximum value before the current row."""
    return SplitWindowFunction(
        within=lambda row_window: F.max(value).over(_preceding_frame(row_window)),
        summary=lambda _sort_key: F.max(value),
        across=lambda summary, block_window: F.max(summary).over(
            _preceding_frame(block_window)
        ),
        combine=F.greatest,
    )


def total(value: ColumnOrName) -> SplitWindowFunction:
    """Return the cumulative sum including the current row, or 0 if all values so far are null."""
    return SplitWindowFunction(
        within=lambda row_window: F.sum(value).over(_cumulative_frame(row_window)),
        summary=lambda _sort_key: F.sum(value),
        across=lambda summary, block_window: F.sum(summary).over(
            _preceding_frame(block_window)
        ),
        combine=_add_null_safe,
    )


def count(condition: ColumnOrName) -> SplitWindowFunction:
    """Return the cumulative count of rows that satisfy the condition, including the current row."""
    return total(as_column(condition).cast("long"))


def position() -> SplitWindowFunction:
    """Return the 1-based row number within the key as a 64-bit integer."""
    return total(F.lit(1))


def key_total(value: ColumnOrName) -> SplitWindowFunction:
    """Return the sum over all rows of the key."""
    return SplitWindowFunction(
        within=lambda row_window: F.sum(value).over(_unbounded_frame(row_window)),
        summary=lambda _sort_key: null_as_zero(F.sum(value)),
        across=lambda summary, block_window: F.sum(summary).over(
            _unbounded_frame(block_window)
        )
        - summary,
        combine=_add_null_safe,
    )

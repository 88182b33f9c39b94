"""Window measures: running, rolling and whole-group values.

Each measure is defined in terms of aggregates whose partial results can be merged, which lets
:class:`sheetmill.operators.ordering.RowOrder` distribute a very large group across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from typing import Literal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


class WindowFrame(Enum):
    """Frame boundaries for a window aggregate, relative to the current row."""

    SO_FAR = (Window.unboundedPreceding, Window.currentRow)
    BEFORE = (Window.unboundedPreceding, -1)
    GROUP = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class WindowAggregate:
    """An aggregate of non-null values over a frame. A ``span`` of n covers the current and n - 1 preceding rows."""

    function: Literal["sum", "min", "max", "last"]
    value: Column
    span: WindowFrame | int = WindowFrame.SO_FAR


@dataclass(frozen=True)
class Measure:
    """Window aggregates (``folds``) and a function (``finish``) that computes the measure from their results."""

    folds: tuple[WindowAggregate, ...]
    finish: Callable[..., Column] = lambda result: result


def _count(
    condition: Column, span: WindowFrame | int = WindowFrame.SO_FAR
) -> WindowAggregate:
    return WindowAggregate("sum", F.when(condition, 1).otherwise(0), span)


def position() -> Measure:
    """Return the row's zero-based position within its group."""
    return Measure(
        (WindowAggregate("sum", F.lit(1)),), lambda row_number: row_number - 1
    )


def position_from_end() -> Measure:
    """Return the row's zero-based position from the end of its group."""
    return Measure(
        (
            WindowAggregate("sum", F.lit(1)),
            WindowAggregate("sum", F.lit(1), WindowFrame.GROUP),
        ),
        lambda row_number, total: total - row_number,
    )


def on_first_row(value: Column) -> Measure:
    """Return the value on the group's first row, and null elsewhere."""
    return Measure(position().folds, lambda row_number: F.when(row_number == 1, value))


def on_last_row(value: Column) -> Measure:
    """Return the value on the group's last row, and null elsewhere."""
    return Measure(
        position_from_end().folds,
        lambda row_number, total: F.when(row_number == total, value),
    )


def running_sum(value: Column) -> Measure:
    """Return the cumulative sum, treating nulls as 0."""
    return Measure((WindowAggregate("sum", F.coalesce(value, F.lit(0))),))


def running_average(value: Column) -> Measure:
    """Return the cumulative mean of non-null values, or null if there are none yet."""
    return Measure(
        (
            WindowAggregate("sum", F.coalesce(value, F.lit(0))),
            _count(value.isNotNull()),
        ),
        F.try_divide,
    )


def running_count(value: Column) -> Measure:
    """Return the cumulative count of non-null values."""
    return Measure((_count(value.isNotNull()),))


def running_count_if(condition: Column) -> Measure:
    """Return the cumulative count of rows that satisfy the condition."""
    return Measure((_count(condition),))


def running_max(value: Column) -> Measure:
    """Return the cumulative maximum, or null before the first non-null value."""
    return Measure((WindowAggregate("max", value),))


def running_min(value: Column) -> Measure:
    """Return the cumulative minimum, or null before the first non-null value."""
    return Measure((WindowAggregate("min", value),))


def latest_value(value: Column) -> Measure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return Measure((WindowAggregate("last", value),))


def previous_value(value: Column) -> Measure:
    """Return the last non-null value before the current row."""
    return Measure((WindowAggregate("last", value, WindowFrame.BEFORE),))


def rolling_sum(value: Column, rows: int = 7) -> Measure:
    """Return the sum over a trailing window of ``rows`` rows, or null if it is incomplete or contains a null."""
    if rows < 1:
        raise ValueError("a rolling window needs at least one row")
    aggregates = (WindowAggregate("sum", value, rows), _count(value.isNotNull(), rows))
    return Measure(aggregates, lambda total, count: F.when(count == rows, total))


def rolling_average(value: Column, rows: int = 7) -> Measure:
    """Return the rolling mean, with the same window and null handling as :func:`rolling_sum`."""
    total = rolling_sum(value, rows)
    return Measure(total.folds, lambda *results: total.finish(*results) / rows)


def group_total(value: Column) -> Measure:
    """Return the sum over the whole group, treating nulls as 0."""
    return Measure(
        (WindowAggregate("sum", F.coalesce(value, F.lit(0)), WindowFrame.GROUP),)
    )


def percent_of_total(value: Column) -> Measure:
    """Return the value as a percentage of the group total, or null if the total is 0."""
    return Measure(
        group_total(value).folds, lambda total: F.try_divide(100.0 * value, total)
    )


def percent_change(value: Column) -> Measure:
    """Return the percentage change from the previous row, forward-filling nulls."""
    aggregates = (
        WindowAggregate("last", value),
        WindowAggregate("last", value, WindowFrame.BEFORE),
    )
    return Measure(
        aggregates,
        lambda current, previous: 100.0 * (F.try_divide(current, previous) - 1),
    )

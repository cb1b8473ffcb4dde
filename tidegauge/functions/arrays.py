"""Statistics over a short series stored in an array column."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of an array, or null if it is empty.

    The array must be sorted in ascending order and contain no nulls.
    """
    position = (F.size(values) - 1) * quantile
    lower_index = F.floor(position).cast("int")
    lower = F.get(values, lower_index)
    upper = F.get(values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - lower_index)


def trailing_mean(
    value_at: Callable[[Column], Column],
    position: Column,
    length: int,
    first: Column | int = 0,
) -> Column:
    """Return the mean of the non-null values in the `length` entries ending at `position`.

    Entries before position `first` are excluded.
    """
    positions = [position - offset for offset in reversed(range(length))]
    entries = [F.when(pos >= first, value_at(pos)) for pos in positions]
    total = reduce(add, (F.coalesce(entry, F.lit(0.0)) for entry in entries))
    non_null_count = reduce(add, (entry.isNotNull().cast("int") for entry in entries))
    return F.try_divide(total, non_null_count)

"""Calendar arithmetic on dates, independent of the session's time zone."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from itertools import chain, groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Beyond this many ranges, an IN predicate is cheaper than evaluating each range.
_MAX_RANGES = 12


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, aliased as `month`."""
    return F.trunc(day, "month").alias("month")


def month_number(day: Column | str) -> Column:
    """Return an ordinal that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def is_in_days(
    column: str,
    days: Iterable[date],
    format_day: Callable[[date], str] = date.isoformat,
) -> Column:
    """Build a predicate that checks whether `column` is in `days` and supports file pruning.

    `format_day` converts a day to the column's value and must preserve chronological order.
    """
    indexed_days = enumerate(sorted(set(days)))
    consecutive = groupby(indexed_days, key=lambda item: item[1].toordinal() - item[0])
    day_runs = [[f"'{format_day(day)}'" for _, day in run] for _, run in consecutive]
    if len(day_runs) > _MAX_RANGES:
        return F.expr(f"{column} IN ({', '.join(chain(*day_runs))})")
    ranges = (
        f"{column} >= {values[0]} AND {column} <= {values[-1]}" for values in day_runs
    )
    return F.expr(" OR ".join(ranges) or "false")

"""Timestamp expressions. All are based on the Unix epoch and independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    date_from_unix_date,
    exp,
    expr,
    floor,
    greatest,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from groundswell.functions import ColumnOrName
from groundswell.timeline import DAY_S, SECOND_US, TimeRange, to_micros

# Limit the decay within one era to a factor of e ** -100, which is well within the range of a double.
ERA_EXPONENT = 100
MAX_ERA_S = 3650 * DAY_S


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(dt)))


def in_time_range(time_range: TimeRange, time_col: str = "ts") -> Column:
    """Return a predicate testing whether ``time_col`` is in ``time_range``, in a form that allows pushdown."""
    return in_any_time_range([time_range], time_col)


def in_any_time_range(time_ranges: Iterable[TimeRange], time_col: str = "ts") -> Column:
    """Return a predicate like :func:`in_time_range` that matches any of ``time_ranges``."""

    def to_sql(time_range: TimeRange) -> str:
        bounds = {">=": time_range.start_us, "<": time_range.end_us}
        conditions = [
            f"`{time_col}` {op} timestamp_micros({bound})"
            for op, bound in bounds.items()
            if bound is not None
        ]
        return " AND ".join(conditions) or "true"

    return expr(
        " OR ".join(dict.fromkeys(to_sql(r) for r in time_ranges if not r.is_empty))
        or "false"
    )


def window_number(time_col: ColumnOrName, width_s: int | Column) -> Column:
    """Return the index of the window containing ``time_col``, counted from the epoch and negative before 1970."""
    return floor(unix_seconds(time_col) / width_s)


def window_start(time_col: ColumnOrName, width_s: int) -> Column:
    """Return the start of the window containing ``time_col``."""
    return timestamp_seconds(window_number(time_col, width_s) * width_s)


def window_end(
    time_col: ColumnOrName, width_s: int | Column, *coarser_widths_s: int
) -> Column:
    """Return the window end after rolling ``time_col`` up through the widths. Each end determines the next window."""
    seconds = unix_seconds(time_col)
    for width in (width_s, *coarser_widths_s):
        seconds = (floor(seconds / width) + 1) * width
    return timestamp_seconds(seconds)


def add_seconds(time_col: ColumnOrName, seconds: int | Column) -> Column:
    """Add a whole number of seconds to ``time_col``."""
    return timestamp_micros(
        unix_micros(time_col) + lit(seconds).cast("bigint") * SECOND_US
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / SECOND_US


def utc_date(time_col: ColumnOrName) -> Column:
    """Return the UTC date of ``time_col``."""
    return date_from_unix_date(window_number(time_col, DAY_S))


def as_utc(ntz_col: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to a timestamp, interpreting it as UTC."""
    since_epoch = col(ntz_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def decay_weight(
    time_col: ColumnOrName, as_of: ColumnOrName, decay_per_s: float | Column
) -> Column:
    """Return the exponential decay factor at ``as_of`` for a score recorded at ``time_col``."""
    return exp(seconds_between(time_col, as_of) * decay_per_s)


def era_end(time_col: ColumnOrName, decay_per_s: float | Column) -> Column:
    """Return the end of the era containing ``time_col``. Scores decayed to this shared reference time are additive."""
    rate = greatest(-lit(decay_per_s), lit(ERA_EXPONENT / MAX_ERA_S))
    return window_end(time_col, ceil(ERA_EXPONENT / rate))

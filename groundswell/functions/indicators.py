"""Technical indicators over an array of evenly spaced values. Positions are 1-based.

The efficiency ratio and the adaptive moving average follow Kaufman (1995), *Smarter Trading*.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    coalesce,
    element_at,
    least,
    lit,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
)

from groundswell.functions import ColumnOrName
from groundswell.functions.arrays import array_sum, let

# Smoothing constants for the adaptive moving average, equivalent to a 2-period and a 30-period EMA.
FAST_SMOOTHING = 2 / 3
SLOW_SMOOTHING = 2 / 31


def mean(values: ColumnOrName) -> Column:
    """Return the arithmetic mean."""
    return array_sum(values) / size(values)


def sample_stddev(values: ColumnOrName) -> Column:
    """Return the two-pass sample standard deviation, which is exactly 0 when all values are equal."""
    sum_of_squares = let(
        mean(values), lambda avg: array_sum(values, lambda x: (x - avg) * (x - avg))
    )
    return when(array_min(values) == array_max(values), 0.0).otherwise(
        sqrt(sum_of_squares / (size(values) - 1))
    )


def efficiency_ratio(values: ColumnOrName, position: Column, period: int) -> Column:
    """Divide the absolute net change by the sum of absolute changes over the ``period`` steps up to ``position``.

    The ratio is 0 for a flat series.
    """

    def abs_change(end: Column, lag: int) -> Column:
        return F.abs(element_at(values, end) - element_at(values, end - lag))

    volatility = array_sum(
        sequence(position - (period - 1), position), lambda end: abs_change(end, 1)
    )
    ratio = coalesce(try_divide(abs_change(position, period), volatility), lit(0.0))
    return least(ratio, lit(1.0))


def _append_smoothed(averages: Column, alpha: Column | float, value: Column) -> Column:
    """Append the result of one exponential smoothing step from the last average towards ``value``."""
    previous = element_at(averages, -1)
    return array_append(averages, previous + (value - previous) * alpha)


def exponential_averages(values: ColumnOrName, period: int) -> Column:
    """Return the exponential moving average at each position from ``period`` on, seeded with the simple average."""
    return aggregate(
        F.slice(values, period + 1, size(values)),
        array(mean(F.slice(values, 1, period))),
        lambda averages, value: _append_smoothed(averages, 2 / (period + 1), value),
    )


def adaptive_averages(values: ColumnOrName, period: int) -> Column:
    """Return the adaptive moving average at each position after ``period``, seeded with the value at ``period``."""

    def append_average(averages: Column, position: Column) -> Column:
        alpha = F.pow(
            efficiency_ratio(values, position, period)
            * (FAST_SMOOTHING - SLOW_SMOOTHING)
            + SLOW_SMOOTHING,
            2,
        )
        return _append_smoothed(averages, alpha, element_at(values, position))

    return aggregate(
        sequence(lit(period + 1), size(values)),
        array(element_at(values, period)),
        append_average,
        finish=lambda averages: F.slice(averages, 2, size(averages)),
    )

"""Fixed-point sums of doubles that support retracting a value without residual rounding error.

A double is split into a ``magnitude`` (typical data spans one or two) and a decimal ``amount`` scaled to that
magnitude's unit. Decimal addition is exact, so each per-magnitude sum depends only on the values it currently
includes, regardless of their order or of any large value that was added and later retracted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, lit, log2, zeroifnull

# An amount has 17 to 26 digits, which leaves headroom to sum 10 ** 12 of them.
AMOUNT_TYPE = "decimal(38,16)"
MAGNITUDE_BITS = 32
# Magnitude 0 covers roughly 1e-3 to 4e6.
UNIT_BITS = -10
MIN_MAGNITUDE = -31


def _unit(magnitude: Column) -> Column:
    return F.pow(lit(2.0), magnitude * MAGNITUDE_BITS + UNIT_BITS)


def get_magnitude(value: Column) -> Column:
    """Return the magnitude of a finite double, or 0 for zero and null."""
    raw_magnitude = floor((log2(F.abs(value)) - UNIT_BITS) / MAGNITUDE_BITS)
    return greatest(zeroifnull(raw_magnitude), lit(MIN_MAGNITUDE))


def to_fixed_point(value: Column, magnitude: Column) -> Column:
    """Convert a double to a decimal in its magnitude's unit. Negating the input exactly negates the result."""
    return (value / _unit(magnitude)).cast(AMOUNT_TYPE)


def from_fixed_point(amount: Column, magnitude: Column) -> Column:
    """Convert an amount, or a sum of amounts of the same magnitude, back to a double."""
    return amount.cast("double") * _unit(magnitude)

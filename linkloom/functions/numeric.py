"""Floating-point expressions that remain numerically stable at the limits of the double range."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitudes above 2**300 are scaled by 2**-600 before squaring, and those below 2**-300 by 2**600.
# Scaling by a power of two loses no precision.
_SAFE_RANGE = 2.0**300
_SCALE_FACTOR = 2.0**600


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(column) if isinstance(column, str) else column
    return F.when(F.abs(value) < math.inf, value)


def scaled_norm(column: str) -> Column:
    """Aggregate to a struct of a scale factor (``shift``) and the L2 norm (``length``) of ``shift * column``.

    Sums of squares are computed at three scales in a single pass, and the maximum absolute value
    selects the one that neither overflowed nor underflowed. Non-finite values are ignored.
    """
    value = finite_or_null(column)
    max_abs = F.max(F.abs(value))

    def compute_norm(scale: float) -> Column:
        scaled = value * scale
        norm = F.coalesce(F.sqrt(F.sum(scaled * scaled)), F.lit(0.0))
        return F.struct(F.lit(scale).alias("shift"), norm.alias("length"))

    return (
        F.when(max_abs > _SAFE_RANGE, compute_norm(1 / _SCALE_FACTOR))
        .when(max_abs < 1 / _SAFE_RANGE, compute_norm(_SCALE_FACTOR))
        .otherwise(compute_norm(1.0))
    )


def hashed_uniform(seed: int, *columns: str) -> Column:
    """Hash ``seed`` and the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2.0**53


def sql_double(value: float) -> str:
    """Format ``value`` as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"

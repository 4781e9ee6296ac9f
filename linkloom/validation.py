"""Argument validation that runs before any data is read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, label: str, **expected_types: str) -> None:
    """Validate that ``df`` has each named column with the given SQL type."""
    actual_types = dict(df.dtypes)
    for name, expected_type in expected_types.items():
        if name not in actual_types:
            raise ValueError(
                f"{label} need a column {name!r}; found {sorted(actual_types)}"
            )
        if actual_types[name] != expected_type:
            raise TypeError(
                f"column {name!r} of {label} must be {expected_type}, not {actual_types[name]}"
            )


def require_integer(name: str, value: int, minimum: int = 0) -> None:
    """Validate that ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )


def require_fraction(name: str, value: float) -> None:
    """Validate that ``value`` is in the range (0, 1]."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, not {value!r}")


def require_path(name: str, value: str) -> None:
    """Validate that ``value`` is a non-blank string."""
    if not isinstance(value, str) or not value.strip():
        raise ValueError(f"{name} must be a path, not {value!r}")

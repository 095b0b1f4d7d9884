"""Predicates and helpers with explicit handling of null, NaN and infinite values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the ``conditions`` that are true for each row."""
    return reduce(
        operator.add, (is_true(condition).cast("int") for condition in conditions)
    )


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    return when(is_finite(name), col(name))


def finite_or_zero(name: str) -> Column:
    """Replace null, NaN and infinite values in a column with zero."""
    return finite_or_null(name).otherwise(0.0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``; null if it is null, NaN or infinite."""
    clamped = least(greatest(value, lit(float(low))), lit(float(high)))
    return when(is_finite(value), clamped)

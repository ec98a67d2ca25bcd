"""Null-safe arithmetic: a zero divisor or a non-finite value gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a finite number, false for NaN or +-infinity, null for null."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def non_finite(c) -> Column:
    """True when the value is NaN or infinite (false for null)."""
    x = _col(c)
    return F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(False))


def finite_or_null(c) -> Column:
    x = _col(c)
    return F.when(is_finite(x), x)


def safe_div(num, den) -> Column:
    """num / den in floating point, null when den is zero or the result is not finite.

    A finite number over an infinite one is 0, as in plain floating point.
    """
    n, d = _col(num), _col(den)
    return finite_or_null(F.when(d != 0, n / d))

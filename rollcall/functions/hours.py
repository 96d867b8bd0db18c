"""Exact arithmetic on hours held as two-decimal doubles.

Hours are stored as doubles with two decimals. Sums are taken over whole hundredths
so that adding many values never drifts, and returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import col_of

HUNDREDTHS = "decimal(18,2)"


def sum_hours(c: Column | str) -> Column:
    """Sum of two-decimal hours, exact in hundredths, as a double."""
    return from_cents(F.sum(hundredths(c)))


def hundredths(c: Column | str) -> Column:
    """Hours as a whole number of hundredths, rounded once from all their decimals."""
    return _whole_hundredths(c, (col_of(c).cast(HUNDREDTHS) * 100).cast("long"))


def avg_hours(c: Column | str, scale: int = 2) -> Column:
    """Exact mean, rounded once, half away from zero, to `scale` (2 or more) decimals, as a double."""
    return mean_hours(F.sum(cents(c)), F.count(col_of(c)), scale)


def mean_hours(total: Column, n: Column, scale: int = 2) -> Column:
    """`avg_hours` of n values from their sum in hundredths."""
    total = total * 10 ** (scale - 2)
    doubled = F.abs(total) * 2 + n
    return F.when(n > 0, F.signum(total) * (doubled - doubled % (2 * n)) / (2 * n) / 10**scale)


def cents(c: Column | str) -> Column:
    """Hours as a whole number of hundredths (rounded half away from zero)."""
    return _whole_hundredths(c, F.round(col_of(c).cast("decimal(20,4)") * 100, 0).cast("long"))


def _whole_hundredths(c: Column | str, rounded: Column) -> Column:
    """Doubles that hold two decimals need no decimal arithmetic, which is slow; others are rounded."""
    scaled = col_of(c).cast("double") * 100
    near = F.rint(scaled)
    return F.when((F.abs(scaled - near) < 1e-6) & (F.abs(near) < 1e9), near.cast("long")).otherwise(rounded)


def from_cents(c: Column | str) -> Column:
    """Whole hundredths back to two-decimal hours as the nearest double."""
    return col_of(c).cast("double") / F.lit(100.0)


def seconds_to_cents(seconds: Column) -> Column:
    """Seconds to hundredths of an hour, rounded half away from zero."""
    return F.round(seconds.cast("decimal(20,0)") / F.lit(36), 0).cast("long")

"""Exact money arithmetic in whole cents.

Amounts are ``DECIMAL(7,2)``. A mean is an exact integral sum of cents over a count,
rounded half up (away from zero) to whole cents with integer arithmetic, so neither
floating point nor an intermediate decimal rounding can move a result by a cent.
Sums are kept as ``DECIMAL(38,0)`` so they cannot overflow on very large tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(7,2)"
WIDE = "decimal(38,0)"


def cents(amount: Column) -> Column:
    """A DECIMAL(7,2) amount as an integral DECIMAL(38,0) number of cents."""
    return (amount.cast("decimal(38,2)") * F.lit(100)).cast(WIDE)


def from_cents(c: Column) -> Column:
    """Integral cents back to DECIMAL(7,2)."""
    return (c.cast(WIDE) / F.lit(100)).cast(MONEY)


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for a >= 0 and b > 0, both integral."""
    a, b = a.cast(WIDE), b.cast(WIDE)
    return ((a - F.pmod(a, b)) / b).cast(WIDE)


def rounded_mean(total_cents: Column, n: Column) -> Column:
    """Mean of integral cents as DECIMAL(7,2), rounded half up; NULL when n is 0."""
    total = total_cents.cast(WIDE)
    n = n.cast(WIDE)
    q = floor_div(F.abs(total) * 2 + n, n * 2)
    return F.when(n > 0, from_cents(F.signum(total).cast(WIDE) * q))


def rounded_half(twice_cents: Column) -> Column:
    """A value given as an integral number of half-cents, rounded half up to DECIMAL(7,2)."""
    t = twice_cents.cast(WIDE)
    q = floor_div(F.abs(t) + 1, F.lit(2))
    return from_cents(F.signum(t).cast(WIDE) * q)

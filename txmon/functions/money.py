"""Exact money arithmetic and rounding.

Amounts are stored as doubles. Summing doubles in a distributed plan gives
results that depend on how rows fall into partitions, so every sum here is
taken over the exact decimal value of each amount and only converted back to a
double at the end. Means are that exact sum divided by the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txmon.schema import MONEY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_total(c: str | Column) -> Column:
    """Exact decimal sum of a money column (null when every value is null)."""
    return F.sum(_col(c).cast(MONEY))


def exact_sum(c: str | Column) -> Column:
    """Exact sum of a money column, as a double."""
    return exact_total(c).cast("double")


def rounded_total(c: str | Column, places: int = 2) -> Column:
    """Exact sum rounded to ``places`` decimals, halves away from zero."""
    return F.round(exact_total(c), places).cast("double")


def mean_of(c: str | Column) -> Column:
    """Mean of the non-null values: exact sum over count, as a double."""
    return exact_sum(c) / F.count(_col(c))


def round_half_away(c: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals with halves away from zero.

    Uses only correctly rounded IEEE operations, so any engine that evaluates
    the same expression gets the same bits.
    """
    x = _col(c)
    scale = float(10**places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; null when ``whole`` is 0 or null."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))

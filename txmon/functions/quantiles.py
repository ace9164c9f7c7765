"""Exact and approximate quantiles of a numeric column.

``percentile`` in Spark SQL collects every value of the group into one
buffer, which does not scale to a whole table. :func:`exact_percentile`
instead finds the needed order statistics by repeated histogram narrowing:
each pass counts rows per bucket (a map-side aggregate), only the bucket that
holds the wanted rank is kept, and once it holds few rows they are sorted
directly. Only bucket counts (at most ``buckets`` rows) and the final small
candidate list reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIRECT_LIMIT = 50_000


def kth_smallest(df: DataFrame, col: str, k: int, buckets: int = 1024) -> float:
    """The value at 0-based rank ``k`` among the non-null values of ``col``."""
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if stats.n == 0 or not 0 <= k < stats.n:
        raise ValueError(f"rank {k} outside 0..{stats.n - 1}")
    lo, hi, n, rank = stats.lo, stats.hi, stats.n, k
    while True:
        if lo == hi:
            return lo
        window = values.where(F.col("v").between(lo, hi))
        if n <= DIRECT_LIMIT:
            ordered = [r.v for r in window.orderBy("v").collect()]
            return ordered[rank]
        width = (hi - lo) / buckets
        bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))
        hist = (
            window.groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .orderBy("b")
            .collect()
        )
        before = 0
        for row in hist:
            if before + row.n > rank:
                lo, hi, n, rank = row.lo, row.hi, row.n, rank - before
                break
            before += row.n


def exact_percentile(df: DataFrame, col: str, q: float) -> float:
    """The ``q`` quantile (0..1) of the non-null values of ``col`` with linear
    interpolation between the two nearest ranks, as NumPy's default
    ``percentile``."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        raise ValueError("no values")
    position = q * (n - 1)
    below = math.floor(position)
    fraction = position - below
    low = kth_smallest(df, col, below)
    if fraction == 0 or below + 1 >= n:
        return low
    high = kth_smallest(df, col, below + 1)
    return low + (high - low) * fraction


def approx_percentile(df: DataFrame, col: str, q: float, accuracy: int = 10_000) -> float:
    """A ``q`` quantile with rank error at most ``n / accuracy``; always one of
    the column's values. One map-side sketch per partition."""
    return df.agg(F.percentile_approx(col, q, accuracy).alias("p")).first().p

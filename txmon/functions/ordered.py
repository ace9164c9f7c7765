"""Skew-safe ordered window operations.

A plain ``Window.partitionBy(account)`` sends all of one account's rows to one
task. One hub account can hold a large share of all payments, so these helpers
split each key's rows further into *buckets* (a value that is monotone in the
sort order, such as the minute of the timestamp or a range of ids) and run the
window inside ``(key, bucket)``. What crosses a bucket boundary (a row count, a
sum, the last row) is computed from a small per-bucket summary with a second
window over the summary, and joined back. Results are identical to the plain
window; no task sees more than one bucket of one key.

Keys are compared null-safely: a null key is a group of its own, as in
``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` treating nulls as equal; keeps left's key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    joined = left.join(r, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in keys])


def bucketed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    bucket_order: Column,
    order: Sequence[Column],
    out: str,
) -> DataFrame:
    """``row_number()`` over ``partitionBy(keys).orderBy(order)``, computed per
    ``(keys, bucket)``.

    ``bucket`` must be monotone in ``order`` within a key, and
    ``bucket_order`` must sort buckets the way ``order`` sorts their rows
    (for example ``F.col("_bucket").desc_nulls_last()``); use the name
    ``_bucket`` in it.
    """
    keys = list(keys)
    b = df.withColumn(_B, bucket)
    counts = b.groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _B, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, _B).orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(within))
    joined = null_safe_join(numbered, offsets, [*keys, _B])
    return joined.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_offset", "_rn", _B)


def bucketed_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    values: Sequence[str],
    direction: str = "previous",
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prefix + v`` for each value column: the value on the row just
    before (``direction='previous'``, like ``lag``) or just after
    (``'next'``, like ``lead``) in ``partitionBy(keys).orderBy(order)``.

    ``order`` names columns sorted ascending with nulls first; ``bucket`` must
    be non-decreasing in that order. A row with no neighbour gets nulls, and
    ``prefix + '_found'`` is false for it, which tells it apart from a
    neighbour whose value is null.
    """
    keys = list(keys)
    values = list(values)
    b = df.withColumn(_B, bucket)
    within = Window.partitionBy(*keys, _B).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    payload = F.struct(*[F.col(v) for v in values])
    if direction == "previous":
        shifted = F.lag(payload).over(within)
        edge = F.lead(F.lit(1)).over(within).isNull()
        step = F.lag("_boundary")
    elif direction == "next":
        shifted = F.lead(payload).over(within)
        edge = F.lag(F.lit(1)).over(within).isNull()
        step = F.lead("_boundary")
    else:
        raise ValueError(f"direction must be 'previous' or 'next', not {direction!r}")
    # The payload struct itself is never null, so a null shift marks the
    # bucket's first (or last) row, whose neighbour lies in another bucket.
    # ``_edge`` marks the row a neighbouring bucket needs: the bucket's last
    # row when looking back, its first when looking ahead. Both come from
    # the same sorted window pass.
    marked = b.withColumn("_shifted", shifted).withColumn("_edge", edge)

    summary = marked.where(F.col("_edge")).select(*keys, _B, payload.alias("_boundary"))
    across = Window.partitionBy(*keys).orderBy(F.col(_B).asc_nulls_first())
    carry = summary.select(*keys, _B, step.over(across).alias("_carry"))

    joined = null_safe_join(marked, carry, [*keys, _B])
    neighbour = F.coalesce(F.col("_shifted"), F.col("_carry"))
    out = joined.withColumn("_neighbour", neighbour)
    out = out.withColumn(prefix + "_found", F.col("_neighbour").isNotNull())
    for v in values:
        out = out.withColumn(prefix + v, F.col("_neighbour")[v])
    return out.drop("_shifted", "_edge", "_carry", "_neighbour", _B)


def bucketed_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    bucket_order: Column,
    order: Sequence[Column],
    value: Column,
    out: str,
) -> DataFrame:
    """Running sum of ``value`` over ``partitionBy(keys).orderBy(order)`` with a
    ROWS frame (each row adds itself, ties included). Null while every value so
    far is null, as SQL's running ``SUM``."""
    keys = list(keys)
    b = df.withColumn(_B, bucket).withColumn("_v", value)
    within = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = b.withColumn("_run", F.sum("_v").over(within))
    totals = b.groupBy(*keys, _B).agg(F.sum("_v").alias("_total"))
    before = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, _B, F.sum("_total").over(before).alias("_carry"))
    joined = null_safe_join(running, carry, [*keys, _B])
    total = F.when(
        F.col("_run").isNull() & F.col("_carry").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_run"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0)))
    return joined.withColumn(out, total).drop("_v", "_run", "_carry", _B)

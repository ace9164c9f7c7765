"""Dense row positions in a global order, without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmon.functions.ordered import bucketed_row_number

# Ids are grouped into ranges of 2**16; a range is numbered in one task and
# ranges are offset by the row counts of all earlier ranges.
DEFAULT_BUCKET_BITS = 16


def with_positions(
    df: DataFrame, order_col: str, out: str, start: int = 0, bucket_bits: int = DEFAULT_BUCKET_BITS,
    where: str | None = None,
) -> DataFrame:
    """Adds ``out``: the row's position when sorted by the unique, non-null
    ``order_col`` (``start`` for the first row, then consecutive).

    With ``where`` (a boolean column), only those rows are numbered and the
    others get null; the rows are counted rather than filtered first, so an
    expensive expression behind the flag is evaluated once per row."""
    if where is not None:
        return _flagged_positions(df, order_col, out, start, bucket_bits, where)
    bucket = F.shiftright(F.col(order_col), bucket_bits)
    numbered = bucketed_row_number(
        df,
        keys=[],
        bucket=bucket,
        bucket_order=F.col("_bucket").asc(),
        order=[F.col(order_col).asc()],
        out=out,
    )
    return numbered.withColumn(out, F.col(out) + F.lit(start - 1))


def first_rows(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the lowest ``order_col``: each partition keeps ``n``
    rows and one task merges them. For previews and small exports."""
    return df.orderBy(F.col(order_col).asc()).limit(n)


def first_range(df: DataFrame, order_col: str, n: int, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """As :func:`first_rows` for an ``n`` too large for one task: counts per id
    range tell where the rows end, and only that part is read and numbered.
    ``order_col`` is unique and never null."""
    bucket = F.shiftright(F.col(order_col), bucket_bits)
    counts = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row comes back: the first id range by which n rows have been seen.
    last = (
        counts.withColumn("_seen", F.sum("_n").over(upto))
        .where(F.col("_seen") >= n)
        .agg(F.min("_bucket").alias("_last"))
        .first()["_last"]
    )
    head = df if last is None else df.where(F.col(order_col) < F.lit((last + 1) << bucket_bits))
    numbered = with_positions(head, order_col, "_pos", 0, bucket_bits)
    return numbered.where(F.col("_pos") < n).drop("_pos")


def mark_first(df: DataFrame, value_col: str, n: int, out: str, id_col: str = "txn_id") -> DataFrame:
    """Adds ``out``: whether the row is among the first ``n`` by ``value_col``
    (nulls first), then ``id_col``.

    Counts per value tell where the rows end, so only rows with that one value
    are numbered. Meant for values that repeat, such as minutes or rounded
    scores."""
    upto = Window.orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = df.groupBy(F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    reached = counts.withColumn("seen", F.sum("rows").over(upto)).where(F.col("seen") >= n)
    last = reached.orderBy("seen").select(F.col("value").cast("string").alias("value"), "rows", "seen").first() if n > 0 else None
    if last is None:
        return df.withColumn(out, F.lit(n > 0))
    value, cut = F.col(value_col), F.lit(last.value).cast(df.schema[value_col].dataType)
    tied = first_range(df.where(value.eqNullSafe(cut)).select(id_col), id_col, n - last.seen + last.rows)
    last_id = tied.agg(F.max(id_col)).first()[0]
    before = F.coalesce(value < cut, value.isNull() & cut.isNotNull())
    return df.withColumn(out, before | (value.eqNullSafe(cut) & (F.col(id_col) <= last_id)))


def _flagged_positions(df: DataFrame, order_col: str, out: str, start: int, bucket_bits: int, where: str) -> DataFrame:
    flag = F.col(where).cast("int")
    b = df.withColumn("_bucket", F.shiftright(F.col(order_col), bucket_bits)).withColumn("_flag", flag)
    counts = b.groupBy("_bucket").agg(F.sum("_flag").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(order_col).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = b.withColumn("_seen", F.sum("_flag").over(within))
    joined = running.join(offsets, "_bucket", "left")
    position = F.when(F.col("_flag") == 1, F.col("_offset") + F.col("_seen") + F.lit(start - 1))
    return joined.withColumn(out, position.cast("long")).drop("_bucket", "_flag", "_n", "_offset", "_seen")

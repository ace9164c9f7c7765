"""Join helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmon.sources.tables import stored

# Small lookup tables (category dictionaries, histograms) up to this many
# rows are broadcast; anything larger is joined by shuffle.
BROADCAST_ROW_LIMIT = 10_000
#: Rows that a task sorts or joins at a time, about.
TASK_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` as a broadcast local table when it has at most ``max_rows`` rows,
    else as it is. ``df`` should be a small aggregate: it is computed once here,
    and nothing stays cached, so a later call sees later data."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def spread_join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """A join whose two sides both stay on the executors. For jobs with many
    joins of tables that grow with the input: Spark would broadcast each one that
    is still small enough, and the driver builds and holds all of those."""
    return left.join(right.hint("merge"), on, how)


def deal_out(df: DataFrame, keys: Sequence[str], rows: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as ``rows`` rows need. Joins
    and windows by these keys then move nothing again, and what one task holds
    doesn't grow with the table."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(rows / task_rows)), *keys)


def join_lookup(left: DataFrame, right: DataFrame, key: str, id_col: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Left join with a table that has each ``key`` at most once and need not be
    small. The rows of a frequent key are dealt to several tasks by their
    ``id_col``, each with a copy of the key's entry, so no task gets many more
    than ``task_rows`` rows, however many a single key has."""
    small = broadcast_if_small(right)
    if small is not right:
        return left.join(small, key, "left")
    piece = max(1, task_rows // 10)
    frequent = left.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > piece)
    # At most one row for each piece of the table.
    pieces = F.broadcast(stored(frequent.select(key, F.ceil(F.col("count") / piece).alias("_pieces")), "frequent_keys"))
    last, own = F.coalesce("_pieces", F.lit(1)) - 1, F.xxhash64(id_col)
    dealt = left.join(pieces, key, "left").withColumn("_piece", F.when(F.col(key).isNull(), own).otherwise(F.pmod(own, last + 1)))
    copies = right.join(pieces, key, "left").withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    dealt = deal_out(dealt.drop("_pieces"), [key, "_piece"], left.count(), task_rows)
    return dealt.join(copies.drop("_pieces"), [key, "_piece"], "left").drop("_piece")

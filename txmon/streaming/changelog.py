"""Exactly-once sinks for streaming jobs.

Every micro-batch writes its output into its own ``batch_id=<n>`` folder,
overwriting it. Spark replays an unfinished batch with the same id and the
same input after a restart (the checkpoint records offsets and state), so a
replay rewrites the same folder with the same rows: nothing is lost or
doubled. Readers take the latest version of each key across batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None, before: int | None = None) -> DataFrame | None:
    """All batches written under ``root`` with their ``batch_id``, or those
    ``before`` a batch, or None when nothing has been written yet. Batches without the marker that Spark
    writes last are unfinished and left out."""
    paths = [p for p in _finished_batches(spark, root) if before is None or int(p.rpartition("=")[2]) < before]
    if not paths:
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("basePath", root).parquet(*paths)


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """The last version of each key (null keys included) by ``order``."""
    values = [c for c in changes.columns if c not in keys and c != order]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop. A later
    call with the same checkpoint resumes after the last committed batch."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _finished_batches(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(root, "batch_id=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(f.getPath().getParent().toString()) for f in found or ())

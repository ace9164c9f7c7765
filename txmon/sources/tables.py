"""Stored tables: a folder of Parquet tables, one ``<name>.parquet`` each."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.functions.positions import first_rows
from txmon.schema import PAYMENT_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored payments table with its canonical column order and types."""
    df = read_table(spark, tables_dir, "payments")
    return conform_payments(df)


def conform_payments(df: DataFrame) -> DataFrame:
    """Select the payment columns in canonical order with canonical types."""
    types = {
        "txn_id": "bigint",
        "timestamp": "timestamp_ntz",
        "from_bank": "bigint",
        "from_account": "string",
        "to_bank": "bigint",
        "to_account": "string",
        "amount_received": "double",
        "receiving_currency": "string",
        "amount_paid": "double",
        "payment_currency": "string",
        "payment_format": "string",
        "is_laundering": "int",
    }
    out = []
    for c in PAYMENT_COLUMNS:
        field = df.schema[c]
        col = F.col(c)
        if field.dataType.simpleString() != types[c]:
            col = col.cast(types[c])
        out.append(col.alias(c))
    return df.select(*out)


def write_payments(tx: DataFrame, path: str) -> None:
    """Replace the stored payments table at ``path``; a rerun never appends."""
    tx.select(*PAYMENT_COLUMNS).write.mode("overwrite").parquet(path)


def query_payments(spark: SparkSession, path: str, sql: str, view: str = "wire_transactions") -> DataFrame:
    """Answer a SQL query over the stored payments table, exposed as ``view``."""
    spark.read.parquet(path).createOrReplaceTempView(view)
    return spark.sql(sql)


def head_payments(tx: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` payments in source (``txn_id``) order."""
    return first_rows(tx, "txn_id", n)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, models and stream checkpoints: the
    cluster's checkpoint directory (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh temporary folder; on a cluster the
    setting is required."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        # A single-machine session without a shared folder: use a fresh
        # local one for this session.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No shared checkpoint directory: set spark.checkpoint.dir or call "
        "SparkContext.setCheckpointDir before running jobs that write output"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the work root for one run of ``job``."""
    return os.path.join(work_root(spark), "txmon", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str, **options: int) -> DataFrame:
    """``df`` written once to a fresh folder under the work root and read back,
    for results that several later steps read. ``options`` are the writer's."""
    path = new_run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_side_outputs(spark: SparkSession, job: str, outputs: dict[str, DataFrame], out_dir: str | None = None) -> str:
    """Write a job's reports (small tables) as Parquet, one folder each, under
    ``out_dir`` (a fresh folder under the work root by default); returns the
    folder."""
    out_dir = out_dir or new_run_dir(spark, job)
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return out_dir

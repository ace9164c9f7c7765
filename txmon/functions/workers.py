"""Make the package's Python UDFs self-contained.

Pandas UDFs and grouped-map functions defined in this package are pickled by
value (code and the package functions they call), so executors run them
without the package being installed or shipped with ``--py-files``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def pickle_package_by_value() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["txmon"])
        _done = True


def spread_for_python(df):
    """Round-robin ``df`` over at least the cluster's default parallelism
    before a row-wise Python stage, when it arrives in fewer partitions (a
    small table in one file). Large inputs already have many partitions and
    are passed through without a shuffle, as are streams."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df

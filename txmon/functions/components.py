"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmon.functions.joins import spread_join
from txmon.sources.tables import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of the links; the component is the
    smallest node that can be reached. Nodes aren't null.

    Each pass points every node at the smallest label around it, then at that
    label's own label, so path lengths halve. The label table is written after
    every pass; only whether anything changed reaches the driver."""
    one_way = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = one_way.union(links.select(F.col(b).alias("node"), F.col(a).alias("other")))
    edges = stored(both.distinct(), "component_links")
    labels = stored(
        edges.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component")),
        "component_labels")
    while True:
        around = (
            spread_join(edges, labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node").agg(F.min("component").alias("around"))
        )
        nearer = spread_join(labels, around, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "around").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        step = stored(
            spread_join(nearer, jump, "component", "left").select(
                "node", "before", F.least("component", "beyond").alias("component")),
            "component_labels")
        labels = step.select("node", "component")
        if step.where("component < before").isEmpty():
            return labels

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) edges; a component is named by its smallest node.

    Each pass merges every node into its smallest neighbour and keeps the edges
    that still lead elsewhere, so edges vanish quickly and the passes grow with
    the logarithm of a component's width.  Minima are combined before the
    shuffle, so a node with very many neighbours stays cheap.  Edges with a null
    end are left out; no edges give no rows.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(edges.where("a is not null and b is not null").select(low.alias("a"), high.alias("b")).distinct(), "edges")
    labels = None
    while True:
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        into = stored(ends.groupBy(F.col("e.a").alias("node")).agg(F.min(F.least("e.a", "e.b")).alias("into")), "merged")
        if labels is None:
            labels = into.withColumnRenamed("into", "component")
        else:
            labels = stored(
                labels.join(into, labels.component == into.node, "left").select(labels.node, F.coalesce("into", "component").alias("component")),
                "labels",
            )
        to_a = into.select(F.col("node").alias("a"), F.col("into").alias("low"))
        to_b = into.select(F.col("node").alias("b"), F.col("into").alias("high"))
        merged = edges.where("a != b").join(to_a, "a").join(to_b, "b").where("low != high")
        edges = stored(merged.select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return labels

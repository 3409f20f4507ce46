"""Connected components of an edge table, by alternating stars.

Every round links each node's larger neighbours to its smallest one, then its
smaller neighbours likewise, until the edges are stars around the smallest
node of each component.  The edge count never grows, and the rounds are
plain joins and aggregates, so a node with very many edges is split like any
other skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volpanel.llm.tables import keep_table


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (low, high) relinked to the smallest neighbour of each node, itself included."""
    back = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    ahead = edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    near = back.unionByName(ahead) if larger else back
    least = near.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
    moved = (ahead if larger else back).join(least, "node").select(F.col("root").alias("low"), F.col("other").alias("high"))
    if not larger:
        moved = moved.unionByName(least.select(F.col("root").alias("low"), F.col("node").alias("high")))
    return moved.where("low < high").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (low, high) but the roots: the component's smallest node."""
    edges = keep_table(edges.where("low < high").distinct(), "edges")
    size = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high")))
    before = edges.select(size).first()[0]
    while True:
        edges = keep_table(_star(_star(edges, larger=True), larger=False), "edges")
        after = edges.select(size).first()[0]
        if after == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = after

"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and a chain of n nodes converges in about log n steps. No step
collects an adjacency list: each is a per-node min aggregation followed by a skew-safe join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from sendscope.operators.joins import lookup_join
from sendscope.sources.scratch import ScratchDir, materialize


def component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted."""
    links = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    with ScratchDir(edges.sparkSession) as scratch:
        links = scratch.materialize(links.distinct())
        while not _is_star_forest(links):
            for step in (_small_star, _large_star):
                links = scratch.materialize(step(links).distinct())
        return materialize(links.toDF("node", "root"))


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    grandparents = _min_parents(links).withColumnRenamed("child", "parent")
    return lookup_join(links, grandparents, "parent", "left").selectExpr(
        "child", "coalesce(lowest, parent) AS parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and reattach its other parents to that minimum."""
    return lookup_join(links, _min_parents(links), "child").selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = links.selectExpr("stack(2, child, 1, parent, 0) AS (node, as_child)")
    degrees = endpoints.groupBy("node").agg(
        F.max("as_child").alias("as_child"), count("*").alias("n")
    )
    return degrees.filter("as_child = 1 AND n > 1").isEmpty()

"""Connected components using union-find within partitions and pointer jumping across them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendscope.llm.batches import columns
from sendscope.operators.joins import lookup_join
from sendscope.sources.scratch import ScratchDir

# Number of Arrow batches of edges per union-find pass. Bounds each task's memory use.
BATCHES_PER_FOREST = 100


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each `node` in the two-column `edges` to `root`, the smallest node in its component.

    Root nodes are omitted. Each iteration repoints edges to their parent's smallest parent,
    repartitions by node, and replaces each partition's edges with its path-compressed union-find
    forest. The edge count never grows, and a component never has to fit in a single task.
    The result is valid for the lifetime of `scratch`.
    """
    schema = "node long, root long"
    forest = scratch.materialize(
        edges.toDF("node", "root").mapInArrow(_compress_paths, schema)
    )
    while not _is_star_forest(forest):
        min_parents = forest.groupBy("node").agg(F.min("root")).toDF("root", "above")
        reparented = lookup_join(forest, min_parents, "root", "left").selectExpr(
            "node", "coalesce(above, root) AS root"
        )
        forest = scratch.materialize(
            reparented.repartition("node").mapInArrow(_compress_paths, schema)
        )
    return forest.distinct()


def union_sets(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Union each `left[i]` with `right[i]`, and return the smallest member of each element's set."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while batch_group := list(islice(batches, BATCHES_PER_FOREST)):
        endpoints = np.concatenate(
            columns(pa.concat_batches(batch_group), "node", "root")
        )
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        roots = nodes[union_sets(*np.split(node_idx, 2), len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that every node has exactly one root, treating each root as pointing to itself."""
    assignments = forest.selectExpr("stack(2, node, root, root, root) AS (node, root)")
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("torn")
    )
    return not conflict_flags.filter("torn").count()

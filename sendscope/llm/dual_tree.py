"""Dual-tree maximum inner product search between two sets of sparse vectors.

Both sets are sorted so that similar vectors are adjacent, then merged pairwise into binary trees. A
node stores the element-wise maximum of its descendants. Values are non-negative integers, so the
dot product of two nodes is an upper bound for every pair below them. If the bound is less than the
lowest k-th score among the node's items, all of those pairs are pruned (Ram and Gray, 2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sendscope.llm.arrays import (
    hash_to_range,
    splitmix64,
    counts_to_offsets,
    run_indices,
    slices_by_weight,
    concat_ranges,
    run_offsets,
)

# These only affect traversal order and batch size. Results do not depend on them.
SKETCH_SIZE = 32
MAX_PRODUCTS_PER_BATCH = 2**17

# Splitting an item node divides its terms between the children, while splitting a document node
# doubles the work, so the item tree is descended this many levels ahead.
ITEM_TREE_LEAD_LEVELS = 5


class SparseVectors(NamedTuple):
    """CSR matrix: row `i` has the `terms` and `values` from `offsets[i]` to `offsets[i + 1]`."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> SparseVectors:
        counts = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], counts)
        return SparseVectors(
            counts_to_offsets(counts), self.terms[entries], self.values[entries]
        )


def tree_order(vectors: SparseVectors) -> np.ndarray:
    """Return a row order that bisects each node along its direction of greatest variance."""
    n_rows = len(vectors.counts)
    hashes = splitmix64(vectors.terms)
    flat_indices = run_indices(vectors.counts) * SKETCH_SIZE + hash_to_range(
        hashes, SKETCH_SIZE
    )
    signed_values = np.where(hashes & 1, vectors.values, -vectors.values)
    sketches = np.bincount(flat_indices, signed_values, n_rows * SKETCH_SIZE).reshape(
        n_rows, SKETCH_SIZE
    )
    sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1)

    order = np.arange(n_rows)
    for level in range((n_rows - 1).bit_length(), 1, -1):
        node = np.arange(n_rows) >> level
        starts = np.arange(0, n_rows, 1 << level)
        points = sketches[order]
        points -= (np.add.reduceat(points, starts) / np.bincount(node)[:, None])[node]
        projection = np.vecdot(points, points[starts][node])
        for _ in range(2):
            projection = np.vecdot(
                points,
                np.add.reduceat(points * np.sign(projection)[:, None], starts)[node],
            )
        order = order[np.lexsort((projection, node))]
    return order


def build_item_tree(leaves: SparseVectors) -> list[SparseVectors]:
    """Build the tree levels from `leaves` up to the root. Every leaf must be non-empty."""
    levels = [leaves]
    while len((level := levels[-1]).counts) > 1:
        parent = run_indices(level.counts) // 2
        order = np.lexsort((level.terms, parent))
        run_starts = run_offsets(parent, level.terms[order])[:-1]
        maxima = np.maximum.reduceat(level.values[order], run_starts)
        levels.append(
            SparseVectors(
                run_offsets(parent[run_starts]), level.terms[order[run_starts]], maxima
            )
        )
    return levels


class TopMatches:
    """Tracks the top `k` documents per item, ordered by descending score, then ascending id.

    Attributes:
        scores: One row per item. Unfilled slots are 0.
        pairs_scored: Number of item-document pairs that were scored rather than pruned.
    """

    def __init__(
        self, item_tree: Sequence[SparseVectors], min_scores: np.ndarray, k: int
    ) -> None:
        """`min_scores` holds a known lower bound on each item's k-th best score."""
        self.scores, self.doc_ids = np.zeros((2, len(min_scores), k), np.int64)
        self.pairs_scored = 0
        self._items = item_tree
        self._floors = np.maximum(min_scores, 1)
        self._sizes = [level.counts for level in item_tree]
        self._weakest = _build_tree_levels(self._floors, np.minimum)

    def search(
        self, doc_ids: np.ndarray, documents: SparseVectors, n_terms: int
    ) -> None:
        """Search a batch of documents. Their tree is dense: `n_terms` 32-bit values per node."""
        order = tree_order(documents)
        leaves = np.zeros((len(order), n_terms), np.int32)
        leaves[order.argsort()[run_indices(documents.counts)], documents.terms] = (
            documents.values
        )
        doc_tree = _build_tree_levels(leaves, np.maximum)
        root = np.zeros(1, np.int64)

        stack = [(len(self._items) - 1, len(doc_tree) - 1, root, root)]
        while stack:
            item_level, doc_level, item, doc = stack.pop()
            bounds = _dot_products(
                self._items[item_level].take(item), doc_tree[doc_level], doc
            )
            margins = bounds - self._weakest[item_level][item]
            candidates = np.flatnonzero(margins >= 0)
            if item_level == doc_level == 0:
                self.pairs_scored += len(item)
                self._offer(
                    item[candidates],
                    doc_ids[order[doc[candidates]]],
                    bounds[candidates],
                )
                continue
            # Push the most promising pairs last, so they run first and raise the pruning threshold.
            candidates = candidates[margins[candidates].argsort()]
            item, doc = item[candidates], doc[candidates]
            if item_level and item_level + ITEM_TREE_LEAD_LEVELS > doc_level:
                item_level -= 1
                item, doc = _child_pairs(item, doc, len(self._sizes[item_level]))
            else:
                doc_level -= 1
                doc, item = _child_pairs(doc, item, len(doc_tree[doc_level]))
            batches = slices_by_weight(
                self._sizes[item_level][item], MAX_PRODUCTS_PER_BATCH
            )
            stack += [
                (item_level, doc_level, item[batch], doc[batch]) for batch in batches
            ]

    def _offer(self, item: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(item):
            return
        rows, k = np.unique(item), self.scores.shape[1]
        item = np.append(np.repeat(rows, k), item)
        doc_ids = np.append(self.doc_ids[rows], doc_ids)
        scores = np.append(self.scores[rows], scores)
        order = np.lexsort((doc_ids, -scores, item))
        top_k = order[run_offsets(item[order])[:-1, None] + np.arange(k)]
        self.scores[rows], self.doc_ids[rows] = scores[top_k], doc_ids[top_k]
        self._weakest = _build_tree_levels(
            np.maximum(self._floors, self.scores[:, -1]), np.minimum
        )


def _build_tree_levels(leaves: np.ndarray, combine: np.ufunc) -> list[np.ndarray]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        parents = levels[-1][::2].copy()
        right_children = levels[-1][1::2]
        combine(
            parents[: len(right_children)],
            right_children,
            out=parents[: len(right_children)],
        )
        levels.append(parents)
    return levels


def _child_pairs(
    nodes: np.ndarray, paired_nodes: np.ndarray, level_size: int
) -> tuple[np.ndarray, np.ndarray]:
    children = (2 * nodes[:, None] + np.arange(2)).ravel()
    return (
        children[children < level_size],
        np.repeat(paired_nodes, 2)[children < level_size],
    )


def _dot_products(
    sparse: SparseVectors, dense: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    flat_indices = np.repeat(rows * dense.shape[1], sparse.counts) + sparse.terms
    return np.add.reduceat(
        dense.ravel()[flat_indices] * sparse.values, sparse.offsets[:-1]
    )

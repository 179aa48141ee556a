"""Exact top-k inner product search of many items over a document batch, using dual trees (Ram and Gray, 2012).

Items and documents each form a tree whose nodes store the element-wise maximum of their subtree. Values are
non-negative, so the inner product of two nodes is an upper bound on the score of all their pairs. If the bound is
below the lowest k-th score among the node's items, all those pairs are pruned. For two leaves the bound is exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ITEM_TREE_FANOUT = 4
DOCUMENT_TREE_FANOUT = 4

# Hits sort best first: by highest score, then by lowest ID, with null IDs last.
HIT_DTYPE = np.dtype(
    [("negative_score", np.int64), ("lacks_id", np.int8), ("doc_id", np.int64)]
)
# Sentinel used while an item has fewer than k hits. Any positive score outranks it.
NO_HIT = (0, -1, 0)


@dataclass(frozen=True)
class ItemNode:
    """A tree node holding the indices of its ``items``, their sorted ``terms`` and the maximum ``weights`` per term."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    children: Sequence["ItemNode"] = ()

    @classmethod
    def over(cls, nodes: Sequence["ItemNode"]) -> "ItemNode":
        """Build a tree by grouping adjacent nodes under a common parent, and return its root."""
        if len(nodes) == 1:
            return nodes[0]
        chunk_size = -(-len(nodes) // ITEM_TREE_FANOUT)
        children = [
            cls.over(nodes[start : start + chunk_size])
            for start in range(0, len(nodes), chunk_size)
        ]
        terms, term_indices = np.unique(
            np.concatenate([child.terms for child in children]), return_inverse=True
        )
        weights = np.zeros(len(terms), np.int64)
        np.maximum.at(
            weights, term_indices, np.concatenate([child.weights for child in children])
        )
        return cls(
            np.concatenate([child.items for child in children]),
            terms,
            weights,
            children,
        )


def build_document_tree(impacts: np.ndarray) -> list[np.ndarray]:
    """Build the tree levels over a term-document matrix, leaves first. Each node is a column of per-term maxima."""
    levels = [impacts]
    while (child_level := levels[-1]).shape[1] > 1:
        maxima = child_level[:, ::DOCUMENT_TREE_FANOUT].copy()
        for branch in range(1, DOCUMENT_TREE_FANOUT):
            children = child_level[:, branch::DOCUMENT_TREE_FANOUT]
            parents = maxima[:, : children.shape[1]]
            np.maximum(parents, children, out=parents)
        levels.append(maxima)
    return levels


class TopKHits:
    """Tracks each item's top ``k`` hits that outrank its floor, which is a previously known k-th best hit.

    ``products`` counts the bounds and scores computed.
    """

    def __init__(self, floors: np.ndarray, k: int) -> None:
        self._floors = floors
        self._hits = np.repeat(floors[:, None], k, axis=1)
        self.products = 0

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of item indices and hits."""
        items, ranks = np.nonzero(self._hits != self._floors[:, None])
        return items, self._hits[items, ranks]

    def search(
        self, root: ItemNode, impacts: np.ndarray, documents: np.ndarray
    ) -> None:
        """Update the top-k from ``documents``, given as unscored hits. ``impacts`` has one row per term of the root."""
        levels = build_document_tree(impacts)
        # Each entry pairs one item node with a set of document nodes at the same tree level.
        stack = [(root, len(levels) - 1, np.zeros(1, np.int64))]
        while stack:
            node, level, columns = stack.pop()
            bounds = (
                node.weights
                @ levels[level][
                    np.ix_(np.searchsorted(root.terms, node.terms), columns)
                ]
            )
            self.products += len(columns)
            min_kth_score = -self._hits["negative_score"][node.items, -1].max()
            # A document that ties with the k-th score may still win the tie-break on ID.
            is_candidate = bounds >= max(min_kth_score, 1)
            if not is_candidate.any():
                continue
            columns = columns[is_candidate]
            if not level and not node.children:
                self._offer(node.items[0], documents[columns], bounds[is_candidate])
            elif (
                level
                and DOCUMENT_TREE_FANOUT**level
                > (len(node.items) - 1) * DOCUMENT_TREE_FANOUT**2
            ):
                # Split the larger side. Items share fewer terms than documents do, so the item side is weighted higher.
                child_columns = (
                    columns[:, None] * DOCUMENT_TREE_FANOUT
                    + np.arange(DOCUMENT_TREE_FANOUT)
                ).ravel()
                stack.append(
                    (
                        node,
                        level - 1,
                        child_columns[child_columns < levels[level - 1].shape[1]],
                    )
                )
            else:
                stack += [(child, level, columns) for child in node.children]

    def _offer(self, item: int, hits: np.ndarray, scores: np.ndarray) -> None:
        hits["negative_score"] = -scores
        candidates = np.concatenate([self._hits[item], hits])
        self._hits[item] = candidates[
            np.lexsort([candidates[name] for name in reversed(HIT_DTYPE.names)])[
                : self._hits.shape[1]
            ]
        ]

"""Per-document segment trees stored in one array, with searches and updates vectorized across trees level by level."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from caseflow.llm.arrays import counts_to_offsets, concat_ranges


@dataclass(frozen=True)
class SegmentTreeForest:
    """Segment trees of character and token counts, which are the two rows of ``sums``.

    Node n of tree t is column ``bounds[t] + n``. Each tree uses a binary heap layout: node 1 is the root, and the
    second half of the nodes are the leaves.
    """

    sums: np.ndarray
    bounds: np.ndarray

    @classmethod
    def over(
        cls, prefix_sums: np.ndarray, item_bounds: np.ndarray, items_per_leaf: int
    ) -> Self:
        """Build one tree per range of consecutive ``item_bounds``. Each node is a difference of ``prefix_sums``."""
        start, end = item_bounds[:-1], item_bounds[1:]
        n_leaves = 1 << np.frexp(np.maximum(end - start - 1, 0) // items_per_leaf)[
            1
        ].astype(np.int64)
        tree = np.repeat(np.arange(len(start)), 2 * n_leaves)
        node = concat_ranges(0, 2 * n_leaves)
        level = np.maximum(np.frexp(node)[1] - 1, 0)
        width = (n_leaves[tree] >> level) * items_per_leaf * (node > 0)
        left = np.minimum(start[tree] + (node - (1 << level)) * width, end[tree])
        right = np.minimum(left + width, end[tree])
        return cls(
            (prefix_sums.take(right, 1) - prefix_sums.take(left, 1)).astype(np.int32),
            counts_to_offsets(2 * n_leaves),
        )

    @property
    def totals(self) -> np.ndarray:
        """The total character and token counts of each tree."""
        return self.sums.take(self.bounds[:-1] + 1, 1).astype(np.int64)

    def leaves_at(
        self, tree: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the leaf containing each character position, or the nearest non-empty leaf, with its start and end."""
        char_counts = self.sums[0]
        base = self.bounds[tree]
        n_leaves = np.diff(self.bounds)[tree] // 2
        position = np.maximum(np.minimum(position, char_counts[base + 1] - 1), 0)
        node = np.ones_like(base)
        start = np.zeros_like(base)
        while len(active := np.flatnonzero(node < n_leaves)):
            left_chars = char_counts[base[active] + 2 * node[active]]
            goes_right = position[active] >= start[active] + left_chars
            node[active] = 2 * node[active] + goes_right
            start[active] += left_chars * goes_right
        return node, start, start + char_counts[base + node]

    def set_leaves(self, tree: np.ndarray, node: np.ndarray, sums: np.ndarray) -> None:
        """Set the sums of the given leaves in place and update their ancestors. The leaves must be distinct."""
        base = self.bounds[tree]
        deltas = (sums - self.sums[:, base + node]).astype(self.sums.dtype)
        while len(node):
            for row, row_deltas in zip(self.sums, deltas, strict=True):
                np.add.at(row, base + node, row_deltas)
            has_parent = node > 1
            base = base[has_parent]
            node = node[has_parent] // 2
            deltas = deltas[:, has_parent]

    def with_leaves(
        self, tree: np.ndarray, after_node: np.ndarray, sums: np.ndarray
    ) -> Self:
        """Return a forest with new leaves inserted after the given ones. Trees that grow drop their empty leaves."""
        if not len(tree):
            return self
        n_leaves = np.diff(self.bounds) // 2
        leaf_idx = concat_ranges(self.bounds[:-1] + n_leaves, n_leaves)
        insert_idx = np.searchsorted(leaf_idx, self.bounds[tree] + after_node, "right")
        leaves = np.insert(self.sums[:, leaf_idx], insert_idx, sums, axis=1)
        tree_idx = np.insert(
            np.repeat(np.arange(len(n_leaves)), n_leaves), insert_idx, tree
        )
        keep_mask = (leaves[0] > 0) | ~np.isin(tree_idx, tree)
        prefix_sums = np.stack([counts_to_offsets(row[keep_mask]) for row in leaves])
        return self.over(
            prefix_sums,
            counts_to_offsets(
                np.bincount(tree_idx[keep_mask], minlength=len(n_leaves))
            ),
            1,
        )

"""Scan vectors one block of dimensions at a time, pruning candidates early (Gao and Long, SIGMOD 2023).

After a random rotation, the fraction of any squared distance that falls in the first d of D coordinates follows a beta
distribution with mean d / D. A candidate can beat a query's k-th best inner product only within a certain distance.
If its partial distance is already too large for that, at a given number of standard deviations, the hypothesis is
rejected and the pair is pruned. While many pairs remain, each block still uses a dense matrix multiplication, which is
faster than gathering their rows.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from caseflow.llm.arrays import rank_in_run

# Rotated vectors are stored in single precision; this fraction of the squared norms allows for the rounding error.
_ROUNDING_TOLERANCE = 1e-5
_PAIRS_PER_STEP = 16_384
_DENSE_FRACTION = 1 / 32


@dataclass(frozen=True)
class BlockedVectors:
    """Ids, original vectors, and the rotated vectors as one matrix per block of columns."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]

    def take(self, indices: np.ndarray) -> Self:
        """Return the vectors at the given row indices."""
        return type(self)(
            self.ids[indices],
            self.originals[indices],
            [block[indices] for block in self.blocks],
        )


def prune_candidate_pairs(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    min_scores: np.ndarray,
    deviations: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs whose inner product may reach the query's minimum score."""
    n_dims = sum(block.shape[1] for block in queries)
    sq_norm_sums = np.add.outer(
        *(
            sum(np.vecdot(block, block) for block in side)
            for side in (queries, candidates)
        )
    )
    max_dist = (1 + _ROUNDING_TOLERANCE) * sq_norm_sums - 2 * min_scores[
        :, None
    ].astype(np.float32)

    def max_distance_fraction(n_scanned: int) -> float:
        mean = n_scanned / n_dims
        return min(
            mean + deviations * (mean * (1 - mean) / (n_dims / 2 + 1)) ** 0.5, 1.0
        )

    (query_block, *remaining_query_blocks), (
        candidate_block,
        *remaining_candidate_blocks,
    ) = (queries, candidates)
    partial_dist = _squared_distances(query_block, candidate_block)
    n_scanned = query_block.shape[1]
    row, column = np.nonzero(
        partial_dist <= max_distance_fraction(n_scanned) * max_dist
    )
    partial_dist = partial_dist[row, column]
    max_dist = max_dist[row, column]
    for query_block, candidate_block in zip(
        remaining_query_blocks, remaining_candidate_blocks, strict=True
    ):
        if len(row) > _DENSE_FRACTION * sq_norm_sums.size:
            partial_dist += _squared_distances(query_block, candidate_block)[
                row, column
            ]
        else:
            for batch in _batch_slices(len(row)):
                difference = query_block[row[batch]] - candidate_block[column[batch]]
                partial_dist[batch] += np.vecdot(difference, difference)
        n_scanned += query_block.shape[1]
        keep = partial_dist <= max_distance_fraction(n_scanned) * max_dist
        row = row[keep]
        column = column[keep]
        partial_dist = partial_dist[keep]
        max_dist = max_dist[keep]
    return row, column


class TopKMatches:
    """The running top ``k`` candidates for each query, best first, with ties broken by the smaller id.

    ``min_scores`` holds each query's k-th best score from other scans, so worse candidates are pruned from the start.
    """

    def __init__(
        self,
        queries: BlockedVectors,
        min_scores: np.ndarray,
        k: int,
        scale: float,
        deviations: float,
    ) -> None:
        self.queries = queries
        self.bars = min_scores
        self.scale = scale
        self.deviations = deviations
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def scan(self, query_indices: np.ndarray, candidates: BlockedVectors) -> None:
        """Update the selected queries' top k from ``candidates``. Unpruned pairs are scored on the original vectors."""
        queries = self.queries.take(query_indices)
        k = self.scores.shape[1]
        min_scores = (
            np.maximum(self.scores[query_indices, -1], self.bars[query_indices])
            / self.scale**2
        )
        row, column = prune_candidate_pairs(
            queries.blocks, candidates.blocks, min_scores, self.deviations
        )
        not_self = queries.ids[row] != candidates.ids[column]
        row = row[not_self]
        column = column[not_self]
        scores = np.empty(not_self.sum())
        for batch in _batch_slices(len(row)):
            scores[batch] = (
                queries.originals[row[batch]] * candidates.originals[column[batch]]
            ).sum(axis=1)
        updated = np.unique(query_indices[row])
        row = np.append(query_indices[row], np.repeat(updated, k))
        ids = np.append(candidates.ids[column], self.ids[updated])
        scores = np.append(scores, self.scores[updated])
        order = np.lexsort((ids, -scores, row))
        top_k = order[rank_in_run(row[order]) < k].reshape(-1, k)
        self.ids[updated], self.scores[updated] = ids[top_k], scores[top_k]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.add.outer(np.vecdot(left, left), np.vecdot(right, right)) - 2 * (
        left @ right.T
    )


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _PAIRS_PER_STEP)
        for start in range(0, count, _PAIRS_PER_STEP)
    ]

"""Vamana graph index and search for one shard of unit vectors (DiskANN, Subramanya et al., NeurIPS 2019).

Searches run in lockstep, so each NumPy call is vectorized over a batch of queries. Each node's adjacency list is a
row of node indices padded with -1. Distances are cosine distances (one minus the cosine similarity), which for unit
vectors equal half the squared Euclidean distance.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from caseflow.llm.arrays import rank_in_run
from caseflow.llm.vectors import top_k_indices, fit_centroids

_N_MEDOIDS = 8
_MAX_INSERTS = 256
# An edge shorter than this fraction of the distance to the query is treated as leading to a near-duplicate.
_SHORT_EDGE_THRESHOLD = 0.05


@dataclass(frozen=True)
class FlatGraph:
    """A proximity graph of unit vectors (``units``), adjacency lists (``edges``) and edge distances (``gaps``)."""

    units: np.ndarray
    edges: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, units: np.ndarray, edges: np.ndarray) -> Self:
        """Create a graph from existing adjacency lists, computing the edge distances."""
        units = units.astype(np.float32)
        return cls(
            units,
            edges,
            1
            - np.column_stack(
                [np.vecdot(units, units[targets]) for targets in edges.T]
            ),
        )

    @classmethod
    def build(
        cls, units: np.ndarray, max_degree: int, beam_width: int, alpha: float
    ) -> Self:
        """Build the graph by inserting batches of doubling size, searching the partial graph for their neighbours."""
        graph = cls.of(units, np.full((len(units), max_degree), -1))
        non_medoids = np.random.default_rng(0).permutation(
            np.setdiff1d(np.arange(len(units)), graph.medoids)
        )
        order = np.append(graph.medoids, non_medoids)
        n_inserted = 0
        while n_inserted < len(order):
            nodes = order[
                n_inserted : n_inserted
                + min(max(n_inserted, len(graph.medoids)), _MAX_INSERTS)
            ]
            n_inserted += len(nodes)
            scores = graph.search(graph.units[nodes], beam_width)
            # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
            scores[:, nodes] = graph.units[nodes] @ graph.units[nodes].T
            scores[np.arange(len(nodes)), nodes] = -np.inf
            nearest = top_k_indices(scores, 2 * max_degree)
            graph._prune(
                nodes,
                np.where(np.take_along_axis(scores, nearest, 1) > -np.inf, nearest, -1),
                alpha,
            )
            graph._add_reverse_edges(nodes, alpha)
        return graph

    @cached_property
    def medoids(self) -> np.ndarray:
        """Search entry points: the nodes nearest to the centroids of a few clusters."""
        return np.unique(
            (fit_centroids(self.units, _N_MEDOIDS) @ self.units.T).argmax(axis=1)
        )

    def search(
        self,
        queries: np.ndarray,
        beam_width: int,
        query_nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Run a greedy beam search from the medoids and from each query's own node (-1 if it has none).

        Returns each query's cosine similarity to every visited node, and ``-inf`` for unvisited nodes.
        """
        # The extra column is a sentinel for the -1 padding.
        scores = np.full((len(queries), len(self.units) + 1), -np.inf, np.float32)
        scores[:, -1] = 0
        active = np.arange(len(queries))

        def score_unvisited(neighbours: np.ndarray) -> np.ndarray:
            row, column = np.nonzero(scores[active[:, None], neighbours] == -np.inf)
            query, node = active[row], neighbours[row, column]
            cosines = np.full(neighbours.shape, -np.inf, np.float32)
            scores[query, node] = cosines[row, column] = np.vecdot(
                queries[query], self.units[node]
            )
            return cosines

        nodes = np.tile(self.medoids, (len(queries), 1))
        nodes = nodes if query_nodes is None else np.column_stack([nodes, query_nodes])
        cosines = score_unvisited(nodes)
        is_open = cosines > -np.inf
        while True:
            beam = np.argsort(-cosines, axis=1)[:, :beam_width]
            pending = np.flatnonzero(np.take_along_axis(is_open, beam, 1).any(axis=1))
            if not len(pending):
                return scores[:, :-1]
            active = active[pending]
            nodes, cosines, is_open = (
                values[pending[:, None], beam[pending]]
                for values in (nodes, cosines, is_open)
            )
            best = np.arange(len(active)), is_open.argmax(axis=1)
            is_open[best], current_cosine, neighbours = (
                False,
                cosines[best][:, None],
                self.edges[nodes[best]],
            )
            new_cosines = score_unvisited(neighbours)
            # Follow only the best improving short edge; otherwise a cluster of near-duplicates would fill the beam.
            is_short = self.gaps[nodes[best]] < _SHORT_EDGE_THRESHOLD * (
                1 - current_cosine
            )
            best_short = np.where(is_short, new_cosines, -np.inf).max(
                axis=1, keepdims=True
            )
            new_cosines[
                is_short
                & ((new_cosines < best_short) | (new_cosines <= current_cosine))
            ] = -np.inf
            nodes, cosines = np.hstack([nodes, neighbours]), np.hstack(
                [cosines, new_cosines]
            )
            is_open = np.hstack([is_open, new_cosines > -np.inf])

    def expand_range(
        self, queries: np.ndarray, scores: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of the nodes reachable from visited nodes, using only nodes with cosine >= ``threshold``."""
        frontier = scores >= threshold
        reached = frontier.copy()
        rows = np.arange(len(queries))
        while (is_active := frontier.any(axis=1)).any():
            rows = rows[is_active]
            sources = np.flatnonzero(frontier.any(axis=0))
            candidates = (
                frontier[is_active][:, sources].astype(np.float32)
                @ self._adjacent[sources]
                > 0
            ) & ~reached[rows]
            targets = np.flatnonzero(candidates.any(axis=0))
            candidates[:, targets] &= queries[rows] @ self.units[targets].T >= threshold
            frontier = candidates
            reached[rows] |= frontier
        return reached

    @cached_property
    def _adjacent(self) -> np.ndarray:
        """The undirected boolean adjacency matrix."""
        adjacency = np.zeros((len(self.units), len(self.units) + 1), bool)
        np.put_along_axis(adjacency, self.edges, True, axis=1)
        return adjacency[:, :-1] | adjacency[:, :-1].T

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray, alpha: float) -> None:
        """RobustPrune: link nodes to their nearest candidates, skipping any ``alpha`` times closer to a selected one."""
        distances = np.where(
            candidates >= 0,
            1 - np.vecdot(self.units[candidates], self.units[nodes, None]),
            np.inf,
        )
        order = np.argsort(distances, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        distances = np.take_along_axis(distances, order, 1)
        vectors = self.units[candidates]
        occludes = (
            alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
            <= distances[:, None, :]
        )
        selected = candidates >= 0
        for column in range(candidates.shape[1]):
            selected[:, column + 1 :] &= ~(
                selected[:, column, None] & occludes[:, column, column + 1 :]
            )
        row, column = np.nonzero(
            selected & (np.cumsum(selected, axis=1) <= self.edges.shape[1])
        )
        self.edges[nodes] = -1
        slots = nodes[row], rank_in_run(row)
        self.edges[slots], self.gaps[slots] = (
            candidates[row, column],
            distances[row, column],
        )

    def _add_reverse_edges(self, nodes: np.ndarray, alpha: float) -> None:
        row, column = np.nonzero(self.edges[nodes] >= 0)
        sources = nodes[row]
        targets = self.edges[nodes[row], column]
        order = np.lexsort((self.gaps[sources, column], targets))
        order = order[rank_in_run(targets[order]) < self.edges.shape[1]]
        affected, row = np.unique(targets[order], return_inverse=True)
        incoming = np.full_like(self.edges[affected], -1)
        incoming[row, rank_in_run(row)] = sources[order]
        for start in range(0, len(affected), _MAX_INSERTS):
            batch = slice(start, start + _MAX_INSERTS)
            self._prune(
                affected[batch],
                np.hstack([self.edges[affected[batch]], incoming[batch]]),
                alpha,
            )
